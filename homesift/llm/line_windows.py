"""Removal of repeated lines by overlapping three-line windows, as DataFrame expressions.

Single repeated lines ("Contents", "Yes.") are ordinary; three in a row that stand elsewhere too
are copied text. Every window of three consecutive lines is hashed, the first place of each hash
is found for the whole corpus, and the lines covered by any later occurrence are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.llm.common import free_name, read_table, text_or_empty

WINDOW_LINES = 3


def _content_lines(text: Column) -> Column:
    """(line, hash) of the lines that hold a word; blank lines neither break nor form windows."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(
        i.alias("line"), F.xxhash64(F.trim(line)).alias("hash"), line.rlike(r"[^\x20\x09-\x0D]").alias("content")))
    return F.filter(lines, lambda line: line["content"])


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document with repeated text: ``id``, ``copy`` (a hash of its text) and ``lines``.

    ``lines`` lists the 0-based lines covered by windows that also occur earlier: in a document
    that sorts before by (id, copy), or further up in the same one. Repeated rows, equal in id
    and text, count as one document. The first occurrence is a grouped minimum, combined before
    the shuffle, and the join back on the window hash carries no texts.
    """
    keyed = docs.select(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("copy"),
                        _content_lines(text_or_empty(text)).alias("content"))
    content = F.col("content")
    windows = keyed.where(F.size(content) >= WINDOW_LINES).select("id", "copy", F.explode(F.transform(
        F.slice(content, 1, F.size(content) - (WINDOW_LINES - 1)),
        lambda line, i: F.struct(
            F.xxhash64(*[F.get(content, i + j)["hash"] for j in range(WINDOW_LINES)]).alias("hash"),
            F.array(*[F.get(content, i + j)["line"] for j in range(WINDOW_LINES)]).alias("lines"),
        ))).alias("w")).select("id", "copy", F.col("w.hash").alias("hash"), F.col("w.lines").alias("lines"))
    place = F.struct("id", "copy", F.col("lines")[0].alias("line"))
    firsts = (windows.groupBy("hash").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    later = windows.join(firsts, "hash").where(place > F.col("first"))
    return (later.groupBy("id", "copy")
            .agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines")))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, str, str]:
    """Rewrite ``text`` without its repeated lines; adds the line counts before and of removed ones.

    Returns the frame and the names of the two count columns. A null text stays null, with 0
    lines. A text in which nothing repeats is returned unchanged.
    """
    removed, n_lines, n_removed, copy = (
        free_name(docs.columns, n) for n in ("removed_lines", "n_lines", "n_removed", "text_copy"))
    found = repeated_lines(docs, doc_id, text).select(
        F.col("id").alias("found_id"), F.col("copy").alias("found_copy"), F.col("lines").alias(removed))
    found_id, found_copy = (free_name(docs.columns, n) for n in ("found_id", "found_copy"))
    found = found.toDF(found_id, found_copy, removed)
    joined = docs.withColumn(copy, F.xxhash64(F.col(text))).join(
        found, F.col(f"`{doc_id}`").eqNullSafe(F.col(found_id)) & (F.col(copy) == F.col(found_copy)), "left")
    lines = F.split(F.col(text), "\n")
    rest = F.transform(F.array(lines), lambda ls: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(ls) - 1), F.col(removed)), lambda i: F.get(ls, i)), "\n"))[0]
    return joined.select(
        *[F.when(F.col(removed).isNotNull(), rest).otherwise(F.col(text)).alias(text) if c == text
          else F.col(f"`{c}`") for c in docs.columns],
        F.when(F.col(text).isNull(), F.lit(0)).otherwise(F.size(lines)).cast("long").alias(n_lines),
        F.when(F.col(removed).isNull(), F.lit(0)).otherwise(F.size(removed)).cast("long").alias(n_removed),
    ), n_lines, n_removed


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines repeated from earlier text, and how many were removed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    out, n_lines, n_removed = drop_repeated_lines(docs)
    return out.select("doc_id", n_lines, n_removed, "text")


def keep_new_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without repeated lines; a document left without any word is dropped."""
    out, _, n_removed = drop_repeated_lines(docs)
    emptied = (F.col(n_removed) > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    kept = out.where(~F.coalesce(emptied, F.lit(False)))
    return kept.select(*[
        F.length("text").cast(docs.schema["n_chars"].dataType).alias(c) if c == "n_chars" else F.col(f"`{c}`")
        for c in docs.columns])
