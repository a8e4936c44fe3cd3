"""Line, passage and near-duplicate removal against brute-force versions on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from homesift.llm import jaccard_join, line_windows, packets, substring_dedup
from homesift.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed: int = 3) -> list[tuple[int | None, str | None]]:
    """Random texts over few words, with copies, near copies, shared passages, nulls and blanks."""
    rnd = random.Random(seed)

    def text(n: int) -> str:
        return " ".join(rnd.choice("abcdefghij") + rnd.choice("abcdefghij") + rnd.choice(["", ".", "É"]) for _ in range(n))

    shared = text(45)
    texts = [text(rnd.randrange(5, 120)) for _ in range(25)]
    texts += [t + " " + shared + "\n" + text(9) for t in texts[:6]] + texts[6:10]
    for base in texts[:5]:
        words = base.split(" ")
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += [shared + " " + shared, "", "  \n\t ", "one", "two words", "ONE"]
    rnd.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)] + [(1, None), (2, "aa " * 60)]


def frame(spark, rows):
    # An extra column whose name the operators use themselves.
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, id string").repartition(3)


def test_passages_are_removed_where_they_repeat(spark):
    rows = made_up_texts()
    seen, expected = set(), {}
    for i, text in sorted(rows):
        words = WORD.findall(text or "")
        covered = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                covered[at:at + 20] = [True] * 20
            seen.add(window)
        expected[i] = len(words), sum(covered), " ".join(w for w, c in zip(words, covered, strict=True) if not c)
    got = {r["id"]: (r["n_words"], r["n_removed"], r["text"])
           for r in substring_dedup.drop_repeated_passages(frame(spark, rows)).collect()}
    assert got == expected


def test_an_exact_repeated_row_loses_its_passages_once(spark):
    text = " ".join(f"w{i}" for i in range(30))
    got = sorted(r["n_removed"] for r in substring_dedup.drop_repeated_passages(
        frame(spark, [(5, text), (5, text), (None, "short")])).collect())
    assert got == [0, 0, 30]


def test_without_reference_blocks_no_passage_is_found():
    """The answers to a made-up chunk that repeats a passage, with and without the reference blocks' mark."""
    passage = " ".join(f"w{i}" for i in range(25))
    rows = pa.table({"id": pa.array([1, 2], pa.int64()), "text": pa.array([passage, "x " + passage]), "chunk": pa.array([0, 0], pa.int32())})
    sent = substring_dedup._send_blocks(2)(rows)
    hashes = [np.frombuffer(b.as_buffer(), np.uint32) for b in sent["hashes"]]
    unmarked = sent.set_column(2, "hashes", pa.array([(h & ~substring_dedup.ANCHOR).tobytes() for h in hashes], pa.binary()))
    removed = []
    for packets in (sent, unmarked):
        windows = substring_dedup._send_passages(2)(rows, substring_dedup._find_hits(packets))
        answers = substring_dedup._find_later(windows) if windows.num_rows else windows.rename_columns(["chunk", "share", "answer", "places"])
        removed.append(substring_dedup._cut(rows, answers)["n_removed"].to_pylist())
    assert removed == [[0, 25], [0, 0]]


def test_links_of_all_texts_with_one_id_count(spark):
    """Two texts share an id; a near copy of each must join their group."""
    first, second = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = [(5, first), (5, second), (7, first + " new"), (3, second + " new"), (None, second), (9, "else " * 5)]
    found = {(r["id"], r["n_shingles"]): r["component_id"] for r in jaccard_join.near_duplicates(frame(spark, rows)).collect()}
    assert found == {(5, 58): 3, (7, 59): 3, (3, 59): 3, (None, 58): 3, (9, 1): 9}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_groups_are_the_components_of_all_links(spark, size, percent):
    rows = made_up_texts(4)
    sets = {}
    for i, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = jaccard_join.near_duplicates(frame(spark, rows), size=size, percent=percent).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group) - 5


def test_near_copies_around_a_threshold_stay_linked_through_each_other(spark):
    """A chain in which only neighbours are similar enough is one group."""
    words = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(12):
        rows.append((i, " ".join(words)))
        words[i * 15] = f"new{i}"
        words[i * 15 + 7] = f"other{i}"
    assert {r["component_id"] for r in jaccard_join.near_duplicates(frame(spark, rows)).collect()} == {0}


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 199), (199, 200)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 199: 199, 200: 199}


def test_lines_go_only_where_three_in_a_row_repeat(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\nc\n\nd\ny"), (3, "a\nb\nz"), (4, None), (5, ""), (6, "a\nb\nc\nd"), (None, "q")]
    out, n_lines, n_removed = line_windows.drop_repeated_lines(frame(spark, rows))
    assert {r["doc_id"]: (r["text"], r[n_lines], r[n_removed]) for r in out.collect()} == {
        1: ("a\nb\nc\nd", 4, 0), 2: ("x\n\ny", 6, 3), 3: ("a\nb\nz", 3, 0), 4: (None, 0, 0), 5: ("", 1, 0), 6: ("", 4, 4),
        None: ("q", 1, 0)}


def test_empty_tables(spark):
    empty = frame(spark, [(1, "x")]).where("doc_id = 0")
    assert substring_dedup.drop_repeated_passages(empty).count() == 0
    assert jaccard_join.near_duplicates(empty).count() == 0
    assert line_windows.drop_repeated_lines(empty)[0].count() == 0


def test_hashes_are_dealt_to_equal_ranges_without_visiting_empty_ones():
    rnd = np.random.default_rng(8)
    hashes = np.sort(np.concatenate([rnd.integers(0, 1 << 64, 500, np.uint64), np.array([0, (1 << 64) - 1], np.uint64)]))
    for n_shares in (1, 2, 7, 64, 1 << 31):
        runs = list(packets.deal(hashes, n_shares))
        width = (1 << 64) // n_shares + 1
        assert [(share, int(h)) for share, run in runs for h in hashes[run]] == [(int(h) // width, int(h)) for h in hashes]
        assert len({share for share, _ in runs}) == len(runs) <= min(n_shares, len(hashes))
    assert list(packets.deal(hashes[:0], 4)) == []
