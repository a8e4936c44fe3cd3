"""Ranked search against a plain computation of every score."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from homesift.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def plain_ranking(docs, queries, top):
    held = [(i, Counter(terms_of(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n_docs, n_terms = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for q, text in set(queries):
        scored = []
        for i, c in held:
            m = 75 + 25 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms_of(text))
            if score > 0:
                scored.append((-score, i is None, i))
        out |= {(q, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored)[:top], 1)}
    return out


def made_up_rows():
    rnd = random.Random(8)
    letters = ["the", "Of", "é", "É", "x1", "a_b", "word", "rare", "über", "z"]
    docs = [(i, " ".join(rnd.choices(letters[:rnd.randrange(1, 11)], k=rnd.randrange(1, 60)))) for i in range(3, 300)]
    docs += [(i, "one copy of many, in a large group") for i in range(400, 700)] + [(0, None), (1, ""), (2, " ?! "), (None, "one copy of many, in a large group")]
    queries = [(q, " ".join(rnd.choices(letters, k=rnd.randrange(1, 9)))) for q in range(30)]
    return docs, queries + [(30, "COPY group"), (30, "COPY group"), (31, None), (32, "--"), (33, "unseen"), (34, "rare " * 50)]


@pytest.mark.parametrize("block_terms", [10**6, 40])
def test_the_best_documents_of_each_query(spark, monkeypatch, block_terms):
    monkeypatch.setattr(lexical_search, "TILE_QUERIES", 7)
    monkeypatch.setattr(lexical_search, "TILE_TERMS", 3)
    docs, queries = made_up_rows()
    # Extra columns whose names the search uses itself.
    found = lexical_search.rank_documents(
        spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, rank int"), top=5, block_terms=block_terms)
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == plain_ranking(docs, queries, 5)
    assert len(rows) == len(set(rows))


def test_sums_over_two_to_the_53_are_split():
    """A made-up query that repeats a term half a million times."""
    vocabulary = np.array([5, 9], np.uint64)
    tiles = lexical_search._tiles([np.repeat(vocabulary, 500_000)], vocabulary, np.array([27_000, 1]))
    assert len(tiles) == 2 and all(t.weights.sum() <= lexical_search.WEIGHTS_AT_ONCE for t in tiles)
    assert sum(t.weights for t in tiles).tolist() == [[13_500_000_000], [500_000]]


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([("q", "a")], "item_id string, text string")
    for d, q in ((docs.where("false"), queries), (docs, queries.where("false"))):
        found = lexical_search.rank_documents(d, q)
        assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.collect() == []
