"""Benchmark items hidden in documents, found even when some of their words were changed.

An item may differ from its copy by a tenth of its words (inserted, deleted or replaced). Cut into
one piece more than that budget, at least one piece of it stands unchanged in any such copy. The
pieces are looked up by hash at every word of every text, and around each hit the whole item is
compared by Myers' bit-parallel edit distance, with words as symbols.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.llm.common import free_name, read_table, words_of
from homesift.llm.word_hashes import hash_words, mix, slices, window_sums

ERROR_SHARE = 0.1
# Items with fewer words stand in clean documents by chance.
TELLING_WORDS = 8
ITEMS_PER_PASS = 20_000

FOUND = "row_key long, item_id long, n_errors long, end_word long"


class ItemIndex:
    """The pieces of a bounded number of items, by length, and the items' words."""

    def __init__(self, items: list[tuple[int, str]]):
        words = hash_words(pa.array([text for _, text in items], pa.string()), fold_case=True)
        self.items = []
        pieces: dict[int, list[tuple[int, int, int]]] = {}
        begin = 0
        for (item_id, _), end in zip(items, words.ends.tolist(), strict=True):
            own, n = words.hashes[begin:end], end - begin
            begin = end
            if not n:
                continue
            budget = int(n * ERROR_SHARE)
            length = n // (budget + 1)
            sums = mix(window_sums(own, length))
            for piece in range(budget + 1):
                pieces.setdefault(length, []).append((int(sums[piece * length]), len(self.items), piece * length))
            symbols: dict[int, int] = {}
            for place, word in enumerate(own.tolist()):
                symbols[word] = symbols.get(word, 0) | 1 << place
            self.items.append((item_id, n, budget, symbols))
        self.pieces = {}
        for length, found in pieces.items():
            by_hash: dict[int, list[tuple[int, int]]] = {}
            for value, item, place in found:
                by_hash.setdefault(value, []).append((item, place))
            keys = np.sort(np.fromiter(by_hash, np.uint64, len(by_hash)))
            marks = np.zeros(1 << 20, bool)
            marks[keys >> np.uint64(44)] = True
            self.pieces[length] = keys, marks, by_hash


def closest_end(symbols: dict[int, int], n: int, text: list[int]) -> tuple[int, int]:
    """(distance, end) of the part of ``text`` that is closest to a pattern of ``n`` symbols.

    Myers' algorithm: the differences between neighbouring cells of a column of the edit-distance
    table are held in two bit vectors and updated together for each symbol of the text.
    """
    all_bits, top = (1 << n) - 1, 1 << (n - 1)
    up, down, distance = all_bits, 0, n
    best, best_end = n, 0
    for place, symbol in enumerate(text, 1):
        equal = symbols.get(symbol, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rise, fall = (down | ~(diagonal | up)) & all_bits, up & diagonal
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1) & all_bits, (fall << 1) & all_bits
        up, down = (fall | ~(diagonal | rise)) & all_bits, rise & diagonal
        if distance < best:
            best, best_end = distance, place
    return best, best_end


def _find(index: ItemIndex, hashes: np.ndarray, ends: np.ndarray, left: np.ndarray) -> dict[tuple[int, int], tuple[int, int]]:
    """For each (text, item) found within budget, the fewest errors and the word after the match."""
    found: dict[tuple[int, int], tuple[int, int]] = {}
    tried = set()
    for length, (keys, marks, by_hash) in index.pieces.items():
        sums = mix(window_sums(hashes, length))
        near = np.flatnonzero(marks[sums >> np.uint64(44)] & (left >= length))
        hits = near[keys[np.minimum(np.searchsorted(keys, sums[near]), len(keys) - 1)] == sums[near]]
        texts = np.searchsorted(ends, hits, side="right")
        for hit, text in zip(hits.tolist(), texts.tolist(), strict=True):
            first, last = (int(ends[text - 1]) if text else 0), int(ends[text])
            for item, place in by_hash[int(sums[hit])]:
                start = hit - place
                if (text, item, start) in tried:
                    continue
                tried.add((text, item, start))
                item_id, n, budget, symbols = index.items[item]
                if not budget:
                    # The only piece is the whole item.
                    found.setdefault((text, item_id), (0, hit + n - first))
                    continue
                low, high = max(first, start - budget), min(last, start + n + budget)
                errors, end = closest_end(symbols, n, hashes[low:high].tolist())
                if errors <= budget and (errors, low + end - first) < found.get((text, item_id), (n, 0)):
                    found[text, item_id] = errors, low + end - first
    return found


def find_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and item that it contains: key, ``item_id``, ``n_errors``, ``end_word``.

    ``n_errors`` is the edit distance in words, ``end_word`` the number of the document's words up
    to the end of the match. A-Z is folded to lower case. Null texts count as empty; an item without
    words is in no document. Items of fewer than ten words are found where they stand unchanged. Items
    are taken in passes of a fixed number, so that the index sent to the tasks has a fixed size. Other
    columns are ignored, and repeated rows give repeated results.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("row_key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    known = items.select(F.col(item_key).cast("long").alias("item"), F.col(item_text).alias("body")).where(
        "body IS NOT NULL").distinct()
    passes = max(1, -(-known.count() // ITEMS_PER_PASS))
    results = []
    for number in range(passes):
        part = known.where(F.pmod(F.xxhash64("item", "body"), F.lit(passes)) == number)
        index = spark.sparkContext.broadcast(ItemIndex([(r["item"], r["body"]) for r in part.collect()]))

        def scan(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch["row_key"]
                for first, _, words in slices(batch["text"], fold_case=True):
                    found = _find(index.value, words.hashes, words.ends, words.left_in_text())
                    if found:
                        yield pa.record_batch([
                            keys.take(pa.array([first + text for text, _ in found])),
                            pa.array([item for _, item in found], pa.int64()),
                            pa.array([errors for errors, _ in found.values()], pa.int64()),
                            pa.array([end for _, end in found.values()], pa.int64()),
                        ], names=["row_key", "item_id", "n_errors", "end_word"])

        results.append(rows.mapInArrow(scan, FOUND))
    out = results[0]
    for more in results[1:]:
        out = out.unionAll(more)
    return out.withColumnRenamed("row_key", key)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, with its number of changed words."""
    return find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def keep_clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that contain no benchmark item, unchanged.

    An item of fewer than eight words is a leak only where it is a line of its own.
    """
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    def plain(text: Column) -> Column:
        return F.array_join(words_of(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")), " ")

    key = free_name(docs.columns, "leaking_id")
    short = items.select("item_id", "text").where(F.size(words_of(F.col("text"))) < TELLING_WORDS)
    found = find_items(docs, items.join(short, ["item_id", "text"], "left_anti"))
    if not short.isEmpty():
        some = find_items(docs, short).join(short.withColumnRenamed("text", "item"), "item_id").join(docs.select("doc_id", "text"), "doc_id")
        alone = F.exists(F.split("text", "\n"), lambda line: plain(line) == plain(F.col("item")))
        found = found.unionByName(some.where(alone).select(found.columns))
    leaking = found.select(F.col("doc_id").alias(key)).distinct()
    return docs.join(leaking, docs["doc_id"].eqNullSafe(F.col(key)), "left_anti")
