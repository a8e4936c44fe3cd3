"""Exact removal of passages of 20 or more words that already stand elsewhere in the corpus.

Every text is cut into non-overlapping reference blocks of ten words, and every rolling window of
ten words is looked up among those of all other places. Any passage of 20 words holds one whole
reference block of its own text, so two copies of a passage always meet at such an anchor, however they
are aligned. Hits are extended over the 20-word windows that hold one: these are compared across the
corpus, and as far as they repeat, all but the first occurrence go.

The lookups are an exchange between chunks of whole texts and shares of the hash space:

1. each chunk sends every *distinct* window hash once, packed into arrays, to the hash's share;
2. each share answers which of them meet a reference block of another place;
3. each chunk sends the distinct 20-word windows around these hits the same way;
4. each share answers which of them start earlier in another chunk.

A passage that stands in a third of all texts is thus sent once per chunk, not once per place, and
no group grows with the frequency of a passage. Chunks and shares grow in number with the input.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.llm.common import read_table
from homesift.llm.packets import ANSWERS, PACKETS, chunked, deal, packets
from homesift.llm.word_hashes import Words, hash_words, mix, text_buffers, window_sums

PASSAGE_WORDS = 20
BLOCK_WORDS = PASSAGE_WORDS // 2

# Short hashes keep 30 bits beside the share's own; the low two bits carry flags.
REPEATED, ANCHOR = np.uint32(1), np.uint32(2)
FLAG = np.uint64(1)
NULL_ID = np.iinfo(np.int64).min


class _Chunk:
    """The texts of one chunk in order of id (equal ids by text), with their window hashes."""

    def __init__(self, rows: pa.Table):
        ids = pc.fill_null(rows["id"].combine_chunks(), int(NULL_ID))
        texts = rows["text"].combine_chunks()
        order = pc.sort_indices(pa.table({"id": ids, "text": texts}), [("id", "ascending"), ("text", "ascending")])
        self.rows = rows.take(order)
        self.ids = ids.take(order).to_numpy()
        self.words: Words = hash_words(self.rows["text"])
        self.left = self.words.left_in_text()
        self.blocks = mix(window_sums(self.words.hashes, BLOCK_WORDS))
        self.in_blocks = self.left >= BLOCK_WORDS

    def block_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct hashes of the rolling windows, and the flags of each from this chunk alone."""
        hashes = self.blocks[self.in_blocks]
        start = (np.repeat(self.words.counts, self.words.counts) - self.left)[self.in_blocks]
        distinct, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        anchors = np.isin(distinct, hashes[start % BLOCK_WORDS == 0], assume_unique=False)
        return distinct, (counts > 1) * REPEATED | anchors * ANCHOR

    def passages(self) -> np.ndarray:
        """Hash of the 20-word window from each word on; only where ``left`` allows one. The lowest bit is free."""
        return mix(window_sums(self.words.hashes, PASSAGE_WORDS) ^ np.uint64(1)) & ~FLAG


def _short(hashes: np.ndarray) -> np.ndarray:
    """30 further bits of each hash, in the upper bits of a 32-bit number."""
    return (mix(hashes) >> np.uint64(32)).astype(np.uint32) & ~(REPEATED | ANCHOR)


def _send_blocks(n_shares: int) -> Callable[[pa.Table], pa.Table]:
    def send(rows: pa.Table) -> pa.Table:
        chunk = rows["chunk"][0].as_py()
        hashes, flags = _Chunk(rows).block_hashes()
        packed = _short(hashes) | flags.astype(np.uint32)
        return packets(PACKETS, [(chunk, share, packed[run].tobytes(), b"") for share, run in deal(hashes, n_shares)])

    return send


def _find_hits(sent_rows: pa.Table) -> pa.Table:
    """Per packet a bit per hash: whether it is that of a reference block and stands in several places."""
    parts = [np.frombuffer(b.as_buffer(), np.uint32) for b in sent_rows["hashes"]]
    sent = np.concatenate(parts)
    keys, index, counts = np.unique(sent >> np.uint32(2), return_inverse=True, return_counts=True)
    repeated, anchor = counts > 1, np.zeros(len(keys), bool)
    repeated[index[(sent & REPEATED) > 0]] = True
    anchor[index[(sent & ANCHOR) > 0]] = True
    rows, start = [], 0
    for chunk, share, part in zip(sent_rows["chunk"].to_pylist(), sent_rows["share"].to_pylist(), parts, strict=True):
        own = index[start:start + len(part)]
        start += len(part)
        rows.append((chunk, share, np.packbits((repeated & anchor)[own]).tobytes()))
    return packets(ANSWERS, rows)


def _candidates(chunk: _Chunk, answers: pa.Table, n_shares: int) -> np.ndarray:
    """Places whose 20-word window holds a hit."""
    hashes, _ = chunk.block_hashes()
    hit = np.zeros(len(hashes), bool)
    by_share = dict(zip(answers["share"].to_pylist(), answers["answer"], strict=True))
    for share, run in deal(hashes, n_shares):
        hit[run] = np.unpackbits(np.frombuffer(by_share[share].as_buffer(), np.uint8), count=run.stop - run.start)
    hits = np.zeros(len(chunk.blocks) + 1, np.int64)
    hits[1:][chunk.in_blocks] = hit[np.searchsorted(hashes, chunk.blocks[chunk.in_blocks])]
    sums = hits.cumsum()
    starts = np.flatnonzero(chunk.left >= PASSAGE_WORDS)
    return starts[sums[starts + PASSAGE_WORDS - BLOCK_WORDS + 1] > sums[starts]]


def _send_passages(n_shares: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def send(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return packets(PACKETS, [])
        number, chunk = rows["chunk"][0].as_py(), _Chunk(rows)
        starts = _candidates(chunk, answers, n_shares)
        text = np.searchsorted(chunk.words.ends, starts, side="right")
        hashes, first, counts = np.unique(chunk.passages()[starts], return_index=True, return_counts=True)
        ids = chunk.ids[text[first]]
        # The flag says that the chunk holds the window more than once.
        hashes |= (counts > 1) * FLAG
        return packets(PACKETS, [(number, share, hashes[run].tobytes(), ids[run].tobytes())
                                 for share, run in deal(hashes, n_shares)])

    return send


def _find_later(sent_rows: pa.Table) -> pa.Table:
    """Per packet the repeated hashes, flagged where another chunk holds a text with a smaller id."""
    parts = [np.frombuffer(b.as_buffer(), np.uint64) for b in sent_rows["hashes"]]
    places = [np.frombuffer(b.as_buffer(), np.int64) for b in sent_rows["places"]]
    keys, index = np.unique(np.concatenate(parts) & ~FLAG, return_inverse=True)
    first = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(first, index, np.concatenate(places))
    rows, start = [], 0
    for chunk, share, part, ids in zip(sent_rows["chunk"].to_pylist(), sent_rows["share"].to_pylist(), parts, places, strict=True):
        own = index[start:start + len(part)]
        start += len(part)
        later, here = ids > first[own], (part & FLAG) > 0
        rows.append((chunk, share, ((part & ~FLAG) | later * FLAG)[later | here].tobytes()))
    return packets(ANSWERS, rows)


def _cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """The chunk's texts without the words of windows that start earlier, here or elsewhere."""
    if not rows.num_rows:
        return pa.table({"id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()),
                         "n_removed": pa.array([], pa.int64()), "text": pa.array([], pa.string())})
    chunk = _Chunk(rows)
    starts = np.flatnonzero(chunk.left >= PASSAGE_WORDS)
    hashes = chunk.passages()[starts]
    distinct, first, index = np.unique(hashes, return_index=True, return_inverse=True)
    repeated = np.concatenate([np.zeros(0, np.uint64), *[np.frombuffer(b.as_buffer(), np.uint64) for b in answers["answer"]]])
    later = np.isin(distinct | FLAG, repeated)
    here = later | np.isin(distinct, repeated)
    flagged = starts[later[index] | (here[index] & (first[index] != np.arange(len(starts))))]
    cover = np.zeros(len(chunk.left) + 1, np.int64)
    np.add.at(cover, flagged, 1)
    np.add.at(cover, flagged + PASSAGE_WORDS, -1)
    kept = cover[:-1].cumsum() == 0
    n_words = chunk.words.counts
    data, offsets = text_buffers(chunk.rows["text"])
    data, texts, begin = data.tobytes(), [], 0
    for i, end in enumerate(chunk.words.ends.tolist()):
        words = data[offsets[i]:offsets[i + 1]].split()
        texts.append(b" ".join(compress(words, kept[begin:end])).decode())
        begin = end
    sums = np.concatenate([[0], np.cumsum(~kept)])
    removed = sums[chunk.words.ends] - sums[chunk.words.ends - n_words]
    return pa.table({"id": chunk.rows["id"].combine_chunks(), "n_words": n_words.astype(np.int64),
                     "n_removed": removed.astype(np.int64), "text": pa.array(texts, pa.string())})


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text without passages of 20 or more words that start earlier in the corpus.

    Returns ``id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by one space.
    "Earlier" means a smaller integer id, or the same text further up; a null id sorts first.
    A null text counts as empty and gives an empty text. Of rows with equal ids, the one whose
    text sorts first counts as the earlier, so an exact repeated row loses its passages.
    """
    chunks, n_chunks = chunked(docs, doc_id, text)
    blocks = chunks.applyInArrow(_send_blocks(n_chunks), PACKETS)
    hits = blocks.groupBy("share").applyInArrow(_find_hits, ANSWERS)
    passages = chunks.cogroup(hits.groupBy("chunk")).applyInArrow(_send_passages(n_chunks), PACKETS)
    later = passages.groupBy("share").applyInArrow(_find_later, ANSWERS)
    return chunks.cogroup(later.groupBy("chunk")).applyInArrow(
        _cut, "id long, n_words long, n_removed long, text string")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeat earlier passages and a digest of the words that stay."""
    out = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return out.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
