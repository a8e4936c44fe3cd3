"""Exchange of hashes between chunks of whole texts and shares of the hash space.

A corpus has about as many word windows as words; one row for each would swamp a shuffle. Instead
each chunk of texts sends its distinct hashes once, as packed arrays with one row per share, and
gets one packed answer per row back. A window that stands in a third of all texts is thus sent
once per chunk, and no group grows with how often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

CHUNK_BYTES = 8 << 20
PACKETS = "chunk int, share int, hashes binary, places binary"
ANSWERS = "chunk int, share int, answer binary"


def chunked(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[GroupedData, int]:
    """The texts grouped into chunks of about ``CHUNK_BYTES`` by a hash of the id, and their number.

    Columns: ``id`` (long), ``text`` (null as empty) and ``chunk``. The number of chunks follows
    the size of all texts, with a few per core at least.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_chunks = max(size // CHUNK_BYTES, 4 * docs.sparkSession.sparkContext.defaultParallelism)
    chunk = F.pmod(F.xxhash64("id"), F.lit(n_chunks)).cast("int")
    return docs.withColumn("chunk", chunk).groupBy("chunk"), n_chunks


def deal(hashes: np.ndarray, n_shares: int) -> Iterator[tuple[int, slice]]:
    """Runs of sorted unsigned 64-bit hashes by share; shares are equal ranges of the hash space.

    Only shares that get a hash are visited, so a chunk's work and packets never outnumber its hashes,
    however many shares a large corpus has.
    """
    width = min((1 << 64) // n_shares + 1, (1 << 64) - 1)
    shares = np.minimum(hashes // np.uint64(width), np.uint64(n_shares - 1))
    cuts = [*np.flatnonzero(shares[1:] != shares[:-1]) + 1, len(hashes)]
    start = 0
    for cut in cuts if len(hashes) else []:
        yield int(shares[start]), slice(start, int(cut))
        start = int(cut)


def packets(schema: str, rows: list[tuple]) -> pa.Table:
    """Rows of ``PACKETS`` or ``ANSWERS`` as an Arrow table."""
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [[] for _ in fields]
    return pa.table([pa.array(c, pa.int32() if kind == "int" else pa.binary())
                     for c, (_, kind) in zip(columns, fields, strict=True)], names=[name for name, _ in fields])
