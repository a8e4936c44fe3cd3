"""Near-duplicate documents: all links of word-shingle sets with a Jaccard similarity of 0.9 or more.

The links are the large entries of the product of the document-by-shingle incidence matrix with
its transpose. The product is taken block by block and only where an entry can be large:

* Documents with equal sets are one row of the matrix; their class is linked by definition.
* Two linked documents of sizes a and b share at least 0.9 / 1.9 * (a + b) shingles, so they share
  one among the rarest tenth of each. Only these columns are multiplied, and a pair that meets too
  late in either set to reach the bound is discarded before its full overlap is counted.
* In a column, each document first meets only the most central one. Groups of thousands of near
  copies collapse this way into one component, and only pairs across components remain to be
  multiplied out.

Document frequencies are counted over all documents, by an exchange of packed hashes between
chunks of whole texts and shares of the hash space. They only set the order of the columns: a
clash of two short hashes there can cost time, never a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.llm.common import free_name, read_table, saved
from homesift.llm.components import connected_components
from homesift.llm.packets import ANSWERS, PACKETS, chunked, deal, packets
from homesift.llm.word_hashes import hash_words, mix, window_sums

SHINGLE_WORDS = 3
SIMILAR_PERCENT = 90

SETS = ("id long, n long, print_a long, print_b long, central double, "
        "columns array<long>, places array<int>, shingles binary")


def _min_shared(a: Column, b: Column, percent: int) -> Column:
    """The fewest shingles that linked documents of sizes a and b share."""
    return F.ceil(percent * (a + b) / (100 + percent))


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text its distinct shingle hashes, sorted; a shorter text is one shingle, an empty one none."""
    words = hash_words(texts, fold_case=True)
    hashes, left = mix(window_sums(words.hashes, size)), words.left_in_text()
    begin = 0
    for end in words.ends.tolist():
        n = end - begin
        if n >= size:
            yield np.unique(hashes[begin:end - size + 1])
        elif n:
            whole = words.hashes[begin:end] * np.arange(1, n + 1, dtype=np.uint64)
            yield mix(whole.sum(keepdims=True) + np.uint64(n))
        else:
            yield hashes[:0]
        begin = end


def _send_shingles(n_shares: int, size: int):
    def send(rows: pa.Table) -> pa.Table:
        """Each distinct shingle of the chunk once, with the number of its texts there."""
        sets = list(_shingle_sets(rows["text"].combine_chunks(), size))
        hashes, counts = np.unique(np.concatenate(sets), return_counts=True)
        short = (mix(hashes) >> np.uint64(32)).astype(np.uint32)
        counts = counts.astype(np.float16)
        chunk = rows["chunk"][0].as_py()
        return packets(PACKETS, [(chunk, share, short[run].tobytes(), counts[run].tobytes())
                                 for share, run in deal(hashes, n_shares)])

    return send


def _count_texts(rows: pa.Table) -> pa.Table:
    """Per packet the document frequency of each shingle, as eighths of its binary logarithm."""
    parts = [np.frombuffer(b.as_buffer(), np.uint32) for b in rows["hashes"]]
    counts = np.concatenate([np.frombuffer(b.as_buffer(), np.float16) for b in rows["places"]])
    keys, index = np.unique(np.concatenate(parts), return_inverse=True)
    total = np.bincount(index, weights=counts, minlength=len(keys))
    level = np.minimum(np.ceil(8 * np.log2(np.maximum(total, 1))), 255).astype(np.uint8)[index]
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    return packets(ANSWERS, [
        (chunk, share, own.tobytes()) for chunk, share, own in
        zip(rows["chunk"].to_pylist(), rows["share"].to_pylist(), np.split(level, cuts), strict=True)])


def _describe(n_shares: int, size: int, percent: int):
    def describe(rows: pa.Table, answers: pa.Table) -> pa.Table:
        """Size, fingerprint, rare columns and, where another text shares one of them, the whole set."""
        sets = list(_shingle_sets(rows["text"].combine_chunks(), size)) if rows.num_rows else []
        hashes = np.unique(np.concatenate(sets)) if sets else np.zeros(0, np.uint64)
        level = np.zeros(len(hashes), np.uint8)
        by_share = dict(zip(answers["share"].to_pylist(), answers["answer"], strict=True)) if len(hashes) else {}
        for share, run in deal(hashes, n_shares):
            level[run] = np.frombuffer(by_share[share].as_buffer(), np.uint8)
        out, seen = [], {}
        ids = rows["id"].to_pylist() if rows.num_rows else []
        for i in sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0)):
            own = sets[i]
            n = len(own)
            prints = (int(own.sum().astype(np.int64)), int(mix(own ^ np.uint64(size)).sum().astype(np.int64)))
            row = [ids[i], n, *prints, None, None, None, None]
            if n and (n, *prints) not in seen:
                seen[n, *prints] = True
                own_level = level[np.searchsorted(hashes, own)]
                rarest = np.lexsort((own, own_level))[:n - -(-percent * n // 100) + 1]
                shared = np.flatnonzero(own_level[rarest])
                if len(shared):
                    row[4:] = [float(own_level.mean()), own[rarest[shared]].astype(np.int64), shared, own.tobytes()]
            out.append(row)
        kinds = [pa.int64()] * 4 + [pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
        columns = list(zip(*out, strict=True)) or [[] for _ in kinds]
        names = ["id", "n", "print_a", "print_b", "central", "columns", "places", "shingles"]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return describe


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The full overlap count of each pair from the two sorted sets."""
    for batch in batches:
        shared = [len(np.intersect1d(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64),
                                     assume_unique=True))
                  for a, b in zip(batch["shingles_u"], batch["shingles_v"], strict=True)]
        yield pa.record_batch([batch["u"], batch["v"], batch["n_u"], batch["n_v"], pa.array(shared, pa.int64())],
                              names=["u", "v", "n_u", "n_v", "shared"])


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) that are linked, by their full overlap."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("shingles").alias(f"shingles_{name}"))

    both = pairs.select("u", "v").join(side("u"), "u").join(side("v"), "v")
    counted = both.select("u", "v", "n_u", "n_v", "shingles_u", "shingles_v").mapInArrow(
        _overlaps, "u long, v long, n_u long, n_v long, shared long")
    return counted.where(100 * F.col("shared") >= percent * (F.col("n_u") + F.col("n_v") - F.col("shared"))).select("u", "v")


def _can_link(percent: int) -> Column:
    """Whether a pair that meets in a column could be linked, if this is its first common column.

    Columns are in one order for all documents, so nothing before its place in either set is
    shared: the overlap is at most what each set has from there on.
    """
    most = F.least(F.col("n_u") - F.col("place_u"), F.col("n_v") - F.col("place_v"))
    return most >= _min_shared(F.col("n_u"), F.col("n_v"), percent)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Per document ``id``, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Shingles are runs of ``size`` words with A-Z folded to lower case; a text with fewer words is
    one shingle. A text without words, or a null one, has no shingles and is linked with nothing.
    Rows with equal ids count as one document for links: what one of them is linked to, all are.
    A row with a null id takes the component of the documents with an equal set, if there are any.
    """
    spark = docs.sparkSession
    chunks, n_chunks = chunked(docs, doc_id, text)
    asked = chunks.applyInArrow(_send_shingles(n_chunks, size), PACKETS)
    counted = asked.groupBy("share").applyInArrow(_count_texts, ANSWERS)
    described = saved(chunks.cogroup(counted.groupBy("chunk")).applyInArrow(
        _describe(n_chunks, size, percent), SETS), "shingle-sets")

    # Documents with equal sets are one class, named by a hash of the set's size and fingerprints.
    members = described.select("id", "n", F.when(F.col("n") > 0, F.xxhash64("n", "print_a", "print_b")).alias("class"))
    sets = described.where("shingles IS NOT NULL").withColumn("id", F.xxhash64("n", "print_a", "print_b")).dropDuplicates(["id"])
    sets = saved(sets.select("id", "n", "central", "columns", "places", "shingles"), "class-sets")

    # Each document against the most central one of each of its columns.
    entries = sets.select("id", "n", "central", F.explode(F.arrays_zip("columns", "places")).alias("e")).select(
        F.col("e.columns").alias("column"), "id", "n", F.col("e.places").alias("place"), "central")
    u = entries.select("column", F.col("id").alias("u"), F.col("n").alias("n_u"), F.col("place").alias("place_u"))
    centre = entries.groupBy("column").agg(
        F.max(F.struct("central", "id", "n", "place")).alias("top"), F.count(F.lit(1)).alias("entries")).where("entries > 1")
    centre = centre.select("column", F.col("top.id").alias("v"), F.col("top.n").alias("n_v"), F.col("top.place").alias("place_v"))
    met = u.join(centre, "column").where((F.col("u") != F.col("v")) & _can_link(percent)).groupBy("u", "v").agg(
        F.count(F.lit(1)).alias("columns"))
    best = met.groupBy("u").agg(F.max(F.struct("columns", "v")).alias("best"))
    first_links = saved(_links(best.select("u", F.col("best.v").alias("v")), sets, percent), "links")

    # What is left: pairs in a column across components, all others against the largest one.
    placed = entries.join(connected_components(first_links), entries["id"] == F.col("node"), "left").select(
        "column", "id", "n", "place", F.coalesce("component", "id").alias("part"))
    parts = placed.groupBy("column", "part").agg(F.count(F.lit(1)).alias("size"))
    largest = parts.groupBy("column").agg(F.max(F.struct("size", "part"))["part"].alias("main"),
                                          F.count(F.lit(1)).alias("parts")).where("parts > 1").drop("parts")
    left = placed.join(largest, "column")
    u, v = (left.select("column", "main", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "n", "place", "part")])
            for side in ("u", "v"))
    across = u.where("part_u <> main").join(v.drop("main"), "column").where(
        ((F.col("part_v") == F.col("main")) | (F.col("part_u") < F.col("part_v")))
        & (F.col("part_u") != F.col("part_v")) & _can_link(percent))
    more_links = _links(across.select(F.least("id_u", "id_v").alias("u"), F.greatest("id_u", "id_v").alias("v")).distinct(),
                        sets, percent)

    repeated = members.where("id IS NOT NULL").groupBy("id").agg(F.min("class").alias("u"), F.max("class").alias("v")).where("u <> v")
    found = connected_components(first_links.unionAll(more_links).unionAll(repeated.select("u", "v")))
    classes = members.where("class IS NOT NULL").groupBy("class").agg(F.min("id").alias("least"))
    parts = classes.join(found, classes["class"] == found["node"], "left").select("class", "least", F.coalesce("component", "class").alias("part"))
    least = parts.join(parts.groupBy("part").agg(F.min("least").alias("component_id")), "part").select("class", "component_id")
    return members.join(least, "class", "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near duplicates."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, unchanged.

    Rows with equal ids count as one document and stay or go together; rows with a null id stay.
    Five-word shingles and a similarity of 0.8 are used, which also finds copies with many edits.
    """
    found = near_duplicates(docs, size=5, percent=80)
    dropped = found.where("id <> component_id").select(F.col("id").alias("dropped_id")).distinct()
    key = free_name(docs.columns, "dropped_id")
    return docs.join(dropped.withColumnRenamed("dropped_id", key), docs["doc_id"] == F.col(key), "left_anti")
