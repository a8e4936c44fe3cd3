"""Packing of tokenized documents into fixed-length training sequences with little padding.

Each task keeps a bounded number of open windows while it streams through its documents. Whole
windows are cut off a long document at once; what is left goes into the open window that it fits
best. When it fits none and all windows are in use, the fullest one is topped up with the head of
the piece and emitted, so emitted windows carry no padding. The windows still open at the end of a
task are merged with those of other tasks in the same way, in rounds of ever fewer tasks, until one
task holds what is left.

Token ids are the ones of a byte-level BPE vocabulary given as a rank file.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.llm.common import free_name, read_table, saved

SEQUENCE_TOKENS = 1024
OPEN_WINDOWS = 32
MERGE_TASKS = 16
END_OF_TEXT = b"\0\0\0\0"
TOKEN_BYTES = 4
CACHED_CHUNKS = 300_000

# The split pattern that the vocabulary was made with.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# Written out in a text, this is read as one token, as the vocabulary defines it.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


class Tokenizer:
    """Text to little-endian 32-bit token ids.

    The split pattern always starts a new token at a space between two visible characters, so a
    text is the concatenation of its space-separated chunks. Chunks repeat, and their ids are kept
    in a cache that is emptied when full.
    """

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, special_tokens=SPECIAL_TOKENS,
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        self.cache: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        if any(token in text for token in SPECIAL_TOKENS):
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()
        chunks = text.split(" ")
        if any(not c or c[0].isspace() or c[-1].isspace() for c in chunks):
            return self._encode(text)
        cache = self.cache
        if len(cache) > CACHED_CHUNKS:
            cache.clear()
        out = [self._encode(chunks[0])]
        for chunk in chunks[1:]:
            found = cache.get(chunk)
            if found is None:
                found = cache[chunk] = self._encode(" " + chunk)
            out.append(found)
        return b"".join(out)


@lru_cache(maxsize=1)
def _tokenizer(ranks: bytes) -> Tokenizer:
    return Tokenizer(ranks)


# A sequence's number holds the round, the task in it and a counter: 2^9 rounds, 2^26 tasks, 2^28 sequences.
TASK_BITS, COUNTER_BITS = 26, 28

PIECE = ["row_key", "start", "length", "doc_tokens", "token_ids"]
PIECES = pa.schema([("row_key", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("doc_tokens", pa.int64()), ("token_ids", pa.binary()),
                    ("sequence", pa.int64()), ("offset", pa.int64()), ("done", pa.bool_())])


class Packer:
    """Open windows of one task. A window is a list of pieces; ``emit`` collects finished ones."""

    def __init__(self, open_windows: int = OPEN_WINDOWS, size: int = SEQUENCE_TOKENS):
        self.size, self.limit = size, open_windows
        self.windows: list[list[tuple]] = []
        self.fill: list[int] = []
        self.finished: list[list[tuple]] = []

    def add(self, key: int, start: int, doc_tokens: int, ids: bytes) -> None:
        full = self.size * TOKEN_BYTES
        while len(ids) >= full:
            self.finished.append([(key, start, self.size, doc_tokens, ids[:full])])
            start, ids = start + self.size, ids[full:]
        if ids:
            self._place(key, start, doc_tokens, ids)

    def _place(self, key: int, start: int, doc_tokens: int, ids: bytes) -> None:
        length = len(ids) // TOKEN_BYTES
        room = self.size - length
        fitting = [(fill, i) for i, fill in enumerate(self.fill) if fill <= room]
        if fitting:
            best = max(fitting)[1]
        elif len(self.windows) < self.limit:
            self.windows.append([])
            self.fill.append(0)
            best = len(self.windows) - 1
        else:
            best = max(range(len(self.fill)), key=self.fill.__getitem__)
            head = self.size - self.fill[best]
            self._put(best, (key, start, head, doc_tokens, ids[:head * TOKEN_BYTES]))
            self._place(key, start + head, doc_tokens, ids[head * TOKEN_BYTES:])
            return
        self._put(best, (key, start, length, doc_tokens, ids))

    def _put(self, window: int, piece: tuple) -> None:
        self.windows[window].append(piece)
        self.fill[window] += piece[2]
        if self.fill[window] == self.size:
            self.finished.append(self.windows.pop(window))
            self.fill.pop(window)


def _batch(windows: list[list[tuple]], first: int, done: bool) -> pa.RecordBatch:
    rows = []
    for sequence, window in enumerate(windows, first):
        offset = 0
        for piece in window:
            rows.append((*piece, sequence, offset, done))
            offset += piece[2]
    columns = list(zip(*rows, strict=True)) or [[] for _ in PIECES]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PIECES, strict=True)], schema=PIECES)


def _pack(pieces: Iterator[tuple], task: int, last: bool, flush: int = 4096) -> Iterator[pa.RecordBatch]:
    """Finished sequences as they fill up, then the open windows, marked done only when ``last``."""
    packer, n = Packer(), task << COUNTER_BITS
    for piece in pieces:
        packer.add(*piece)
        if len(packer.finished) >= flush:
            yield _batch(packer.finished, n, True)
            n += len(packer.finished)
            packer.finished = []
    yield _batch(packer.finished, n, True)
    yield _batch(packer.windows, n + len(packer.finished), last)


def _task_number(level: int, partition: int | None = None) -> int:
    """A number that no other task of any round has; the partition is that of the running task."""
    if partition is None:
        from pyspark import TaskContext

        partition = TaskContext.get().partitionId()
    if partition >> TASK_BITS:
        raise ValueError(f"more than {1 << TASK_BITS} tasks")
    return level << TASK_BITS | partition


def pack_documents(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Sequences of at most 1024 tokens, as one row per piece of a document.

    Columns: ``key`` (as given), ``start`` (the document's tokens before the piece), ``length``,
    ``doc_tokens``, ``token_ids`` (little-endian 32-bit), ``sequence_id`` and ``offset``. Each
    document ends with token 0; a null text is an empty one, so it has that token alone. Every
    token lies in exactly one piece, and the pieces of a sequence follow each other without gaps.
    A null key is kept; repeated rows are packed as often as they occur.

    Each round is saved before the next, so a lost executor repeats only its own tasks.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    schema = ("row_key long, start long, length long, doc_tokens long, token_ids binary, "
              "sequence long, offset long, done boolean")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                for row_key, body in zip(batch["row_key"].to_pylist(), batch["text"], strict=True):
                    ids = tokenizer.ids(body.as_py() or "") + END_OF_TEXT
                    yield row_key, 0, len(ids) // TOKEN_BYTES, ids

        yield from _pack(pieces(), _task_number(0), last=False)

    def merge(level: int, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces = (row for batch in batches for row in zip(*[
                batch[c].to_pylist() for c in ("row_key", "start", "doc_tokens", "token_ids")], strict=True))
            yield from _pack(pieces, _task_number(level), last)

        return run

    rows = docs.select(F.col(key).cast("long").alias("row_key"), F.col(text).alias("text"))
    packed = saved(rows.mapInArrow(tokenize, schema), "packed-0")
    finished, level = [packed.where("done")], 0
    tasks = packed.select(F.shiftright("sequence", COUNTER_BITS).alias("task")).distinct().count()
    while level == 0 or tasks > 1:
        tasks, level = max(1, -(-tasks // MERGE_TASKS)), level + 1
        left = packed.where("NOT done").select("row_key", "start", "doc_tokens", "token_ids", "sequence")
        dealt = left.repartition(tasks, F.shiftright("sequence", COUNTER_BITS)).drop("sequence")
        packed = saved(dealt.mapInArrow(merge(level, last=tasks == 1), schema), f"packed-{level}")
        finished.append(packed.where("done"))
    out = finished[0]
    for more in finished[1:]:
        out = out.unionAll(more)
    return out.select(F.col("row_key").alias(key), "start", "length", "doc_tokens", "token_ids",
                      F.col("sequence").alias("sequence_id"), "offset")


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The vocabulary's ranks; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), rank_file())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every piece of the given documents, with their places in the sequences."""
    return pack_documents(docs, rank_file())
