"""Periodic runs against a brute-force search, and the columns derived from them."""

from __future__ import annotations

import hashlib
import random

from homesift.llm.periodic_runs import collapse_runs, run_digests


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of 12 words or more, by trying every period."""
    best = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            if words[i] != words[i + p]:
                i += 1
                continue
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i + p - start >= max(12, 2 * p):
                best.setdefault((start, i + p), p)
    return sorted((s, e - s, p) for (s, e), p in best.items())


def plain_text(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts() -> list[str | None]:
    rnd = random.Random(5)
    texts: list[str | None] = [None, "", " \n\t", "one", "a " * 11, "a " * 12, "a b " * 6, "a b " * 5 + "a", "x\x1cy " * 13, "é\u00a0 " * 30]
    for letters in ("ab", "abc", "abcdefghijklmnop"):
        for _ in range(60):
            words = [rnd.choice(letters) for _ in range(rnd.randrange(1, 90))]
            cut, period = rnd.randrange(len(words)), rnd.randrange(1, 15)
            texts.append("\t ".join(words[:cut] + (words[cut:cut + period] * rnd.randrange(1, 9)) + words[cut:]))
    return texts + [texts[40], texts[40]] + ["long " + "w1 w2 w3 " * 9000 + "end"]


def frame(spark, texts):
    # An extra column whose name the search uses itself.
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)


def split(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().split()]


def test_all_runs_are_found_and_repeats_go(spark):
    texts = made_up_texts()
    found, runs, collapsed = collapse_runs(frame(spark, texts))
    rows = {r["doc_id"]: r for r in found.collect()}
    assert runs != "runs" and len(rows) == len(texts) and rows[0]["runs"] == "x"
    n_runs = 0
    for i, text in enumerate(texts[:-1]):
        expected = plain_runs(split(text))
        n_runs += len(expected)
        assert [tuple(r) for r in rows[i][runs]] == expected, text
        assert rows[i][collapsed] == plain_text(split(text), expected)
    assert n_runs > 150
    assert [tuple(r) for r in rows[len(texts) - 1][runs]] == [(1, 27000, 3)]
    assert rows[len(texts) - 1][collapsed] == "long w1 w2 w3 end"


def test_digests_name_the_longest_run(spark):
    texts = ["a " * 12 + "b c d " + "e f " * 6, "no run here", None]
    rows = {r["doc_id"]: r for r in run_digests(frame(spark, texts)).collect()}
    assert rows[0][1:6] == (2, 0, 12, 1, 12000)
    assert rows[0]["runs_sha256"] == hashlib.sha256(b"0,12,1\n15,12,2\n").hexdigest()
    assert rows[0]["collapsed_sha256"] == hashlib.sha256(b"a b c d e f").hexdigest()
    assert rows[1][1:6] == (0, None, None, None, None)
    assert rows[1]["runs_sha256"] == rows[2]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()


def test_an_empty_table(spark):
    assert run_digests(frame(spark, ["x"]).where("doc_id > 0")).collect() == []
