"""Exact ranked search: the documents that best match each of a set of short texts, by their terms.

A term that few documents hold weighs more, and its count in a document saturates, the sooner the
shorter the document is. All scores are whole numbers, so ranks don't depend on rounding or on the
order of addition.

The queries are held as tiles: up to 256 of them with the terms they use, as a dense matrix of weights.
Each Spark task turns its documents into tiles of term impacts over the same terms and multiplies the
two with BLAS. The products are whole numbers in float64, which is exact below 2^53; a tile whose sums
could pass that is split. Each task keeps its best documents per query, ties resolved by id.

Queries are searched in blocks of ``BLOCK_TERMS`` terms, so what is broadcast stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from homesift.llm.common import read_table
from homesift.llm.word_hashes import slices

TOP = 20
BLOCK_TERMS = 1_000_000
TILE_QUERIES = 256
TILE_TERMS = 4_096
TILE_DOCUMENTS = 512

# A term is a run of ASCII letters and digits and of characters beyond ASCII.
_BREAKS = np.ones(256, bool)
_BREAKS[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz") + list(range(128, 256))] = False

# The length of a document counts for a quarter of the saturation, in hundredths.
LENGTH_SHARE = 25
SCALE = 1_000_000_000
# A document's impact is below a millionth of SCALE * 1000, so this bounds the weights that may be added up exactly.
WEIGHTS_AT_ONCE = 2**53 // 1_000_000 - 1


@dataclass
class Tile:
    """Weights of some terms in some queries; ``terms`` and ``queries`` are numbers within the block."""

    queries: slice
    terms: np.ndarray
    weights: np.ndarray


@dataclass
class Occurrences:
    """How often each query term stands in each text: one entry per text and term found."""

    text: np.ndarray
    term: np.ndarray
    count: np.ndarray
    lengths: np.ndarray


def _occurrences(texts: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[int, Occurrences]]:
    """(first text, occurrences) for a slice of texts at a time; ``vocabulary`` is sorted."""
    for first, _, words in slices(texts, fold_case=True, space=_BREAKS):
        text = np.repeat(np.arange(len(words.ends)), words.counts)
        place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
        known = vocabulary[place] == words.hashes
        keys, count = np.unique(text[known] * len(vocabulary) + place[known], return_counts=True)
        yield first, Occurrences(keys // len(vocabulary), keys % len(vocabulary), count, words.counts)


def _blocks(queries: DataFrame, size: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """(ids, term hashes) of the queries, in blocks that hold about ``size`` terms."""
    ids, terms, total = [], [], 0
    for row in queries.toLocalIterator():
        hashes = [w.hashes for _, _, w in slices(pa.array([row[1]], pa.string()), fold_case=True, space=_BREAKS)]
        ids.append(row[0])
        terms.append(np.concatenate(hashes))
        total += len(terms[-1]) + 1
        if total >= size:
            yield ids, terms
            ids, terms, total = [], [], 0
    if ids:
        yield ids, terms


def term_statistics(texts: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int, int]:
    """(documents that hold each term, documents with any term at all, terms in all documents)."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)
    n = len(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The two places after the vocabulary hold the number of documents and that of all their terms.
        counts = np.zeros(n + 2, np.int64)
        for batch in batches:
            for _, found in _occurrences(batch.column(0), shared.value):
                counts[:n] += np.bincount(found.term, minlength=n)
                counts[n] += np.count_nonzero(found.lengths)
                counts[n + 1] += found.lengths.sum()
        places = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(places, pa.int64()), pa.array(counts[places])], names=["place", "n"])

    totals = np.zeros(n + 2, np.int64)
    for place, found in texts.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        totals[place] = found
    return totals[:n], int(totals[n]), int(totals[n + 1])


def _tiles(terms: list[np.ndarray], vocabulary: np.ndarray, weight: np.ndarray) -> list[Tile]:
    """The queries as matrices of weights; a term that a query repeats counts each time."""
    tiles = []
    for first in range(0, len(terms), TILE_QUERIES):
        part = terms[first:first + TILE_QUERIES]
        query = np.repeat(np.arange(len(part)), [len(t) for t in part])
        used, column = np.unique(np.searchsorted(vocabulary, np.concatenate(part)), return_inverse=True)
        for low in range(0, len(used), TILE_TERMS):
            own = (column >= low) & (column < low + TILE_TERMS)
            some = used[low:low + TILE_TERMS]
            counts = np.bincount((column[own] - low) * len(part) + query[own], minlength=len(some) * len(part))
            left = counts.reshape(len(some), len(part)) * weight[some, None]
            while left.any():
                before = np.cumsum(left, axis=0) - left
                now = np.minimum(left, np.maximum(WEIGHTS_AT_ONCE - before, 0))
                tiles.append(Tile(slice(first, first + len(part)), some, now.astype(np.int64)))
                left = left - now
    return tiles


def _scores(found: Occurrences, tiles: list[Tile], n_queries: int, n_docs: int, n_terms: int) -> Iterator[tuple[int, np.ndarray]]:
    """(first text, scores by text and query) for a tile of texts at a time."""
    mass = 100 - LENGTH_SHARE + LENGTH_SHARE * found.lengths * n_docs // max(n_terms, 1)
    impact = SCALE * found.count // (1000 * found.count + 12 * mass[found.text])
    for first in range(0, len(found.lengths), TILE_DOCUMENTS):
        n = min(TILE_DOCUMENTS, len(found.lengths) - first)
        own = slice(*np.searchsorted(found.text, [first, first + n]))
        text, term, value = found.text[own] - first, found.term[own], impact[own]
        scores = np.zeros((n, n_queries), np.int64)
        for tile in tiles:
            column = np.minimum(np.searchsorted(tile.terms, term), len(tile.terms) - 1)
            hit = tile.terms[column] == term
            impacts = np.zeros((n, len(tile.terms)))
            impacts[text[hit], column[hit]] = value[hit]
            scores[:, tile.queries] += (impacts @ tile.weights.astype(np.float64)).astype(np.int64)
        yield first, scores


def _best(found: pa.Table, top: int) -> pa.Table:
    """The ``top`` rows of each query by falling score; of equal scores the smaller ids, nulls last."""
    found = found.take(pc.sort_indices(found, sort_keys=[("query", "ascending"), ("score", "descending"), ("id", "ascending")]))
    query = found["query"].to_numpy()
    return found.filter(pa.array(np.arange(len(query)) - np.searchsorted(query, query) < top))


def rank_documents(docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id",
                   query_text: str = "text", top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each query, with rank, id and score.

    Returns ``query_id``, rank, ``doc_id`` and score. Of equal scores the smaller id comes first, a null
    id last. Every row of ``docs`` is a document of its own, so copies are listed side by side. Equal
    rows of ``queries`` count once. Null and blank texts have no terms: as documents they match nothing
    and don't count, as queries they give no rows. Other columns are ignored.
    """
    texts = docs.select(F.col(text).alias("text"), F.col(doc_id).alias("id"))
    asked = queries.select(F.col(query_id).alias("query_id"), F.coalesce(F.col(query_text), F.lit("")).alias("text")).distinct()
    found = [_rank_block(texts, ids, terms, asked.schema["query_id"].dataType, top) for ids, terms in _blocks(asked, block_terms)
             if any(len(t) for t in terms)]
    if not found:
        found = [texts.where("false").crossJoin(asked.where("false").select("query_id")).select(
            "query_id", F.lit(0).alias("rank"), "id", F.lit(0).cast("long").alias("score"))]
    return reduce(DataFrame.unionAll, found).toDF(query_id, "rank", doc_id, "score")


def _rank_block(texts: DataFrame, ids: list, terms: list[np.ndarray], id_type, top: int) -> DataFrame:
    vocabulary = np.unique(np.concatenate(terms))
    holding, n_docs, n_terms = term_statistics(texts.select("text"), vocabulary)
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    n_queries = len(ids)
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, _tiles(terms, vocabulary, weight), pa.array(ids, to_arrow_type(id_type))))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, tiles, query_ids = shared.value
        best, least = None, np.ones(n_queries, np.int64)
        for batch in batches:
            for start, found in _occurrences(batch.column(0), vocabulary):
                for first, scores in _scores(found, tiles, n_queries, n_docs, n_terms):
                    row, query = np.nonzero(scores >= least)
                    if not len(row):
                        continue
                    new = pa.table({"query": query, "score": scores[row, query], "id": batch.column(1).take(pa.array(start + first + row))})
                    best = _best(new if best is None else pa.concat_tables([best, new]), top)
                    # Documents below a query's last place are out; equal ones still compete by id.
                    held = best["query"].to_numpy()
                    full = np.flatnonzero(np.bincount(held, minlength=n_queries) == top)
                    least[full] = best["score"].to_numpy()[np.searchsorted(held, full, side="right") - 1]
        if best is not None:
            best = best.combine_chunks()
            yield from best.append_column("query_id", query_ids.take(best["query"].combine_chunks())).to_batches()

    found = texts.mapInArrow(search, f"query long, score long, id {texts.schema['id'].dataType.simpleString()}, query_id {id_type.simpleString()}")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
