"""64-bit hashes of words and word windows for whole Arrow columns, with NumPy.

Texts are handled as UTF-8 bytes, in slices of about a megabyte, so the working arrays stay small
however large a batch or a single text is. Words are runs of anything but ASCII white space.
Two different windows share a hash with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a 64-bit finalizer); keeps the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITE_SPACE)] = True


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = _powers(_BASE, 1 << 16)
    down = _powers(_BASE_INVERSE, 1 << 16)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        return cls.up[:n], cls.down[:n]


@dataclass
class Words:
    """Word hashes of several texts in a row; text ``i`` has words ``ends[i - 1]`` to ``ends[i]``.

    ``starts`` has the byte at which each word starts, where the words come from one slice.
    """

    hashes: np.ndarray
    ends: np.ndarray
    starts: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.ends, prepend=0)

    def left_in_text(self) -> np.ndarray:
        """For each word, how many words its text has from there to its end."""
        return np.repeat(self.ends, self.counts) - np.arange(len(self.hashes))


def _hash_bytes(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray, space: np.ndarray) -> Words:
    """Hashes of the words in ``data``; ``offsets`` bound the texts, which also end words."""
    solid = ~space[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = solid[cuts]
    ends[cuts - 1] = solid[cuts - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[:-1], out=sums[1:])
    hashes = mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))
    return Words(hashes, np.searchsorted(begin, offsets[1:], side="left"), begin)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes and the n + 1 offsets of an Arrow string array; nulls count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets


def slices(texts: pa.Array, fold_case: bool = False, space: np.ndarray = _IS_SPACE) -> Iterator[tuple[int, int, Words]]:
    """(first text, one past the last, their words) for runs of texts of about ``SLICE_BYTES``."""
    data, offsets = text_buffers(texts)
    codes = _FOLDED_CODES if fold_case else _BYTE_CODES
    n, first = len(offsets) - 1, 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), n)
        low, high = offsets[first], offsets[last]
        yield first, last, _hash_bytes(data[low:high], offsets[first:last + 1] - low, codes, space)
        first = last


def hash_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """The word hashes of all texts of an Arrow column together."""
    parts = [words for _, _, words in slices(texts, fold_case)]
    if not parts:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64))
    starts = np.cumsum([0, *[len(p.hashes) for p in parts[:-1]]])
    return Words(np.concatenate([p.hashes for p in parts]),
                 np.concatenate([p.ends + s for p, s in zip(parts, starts, strict=True)]))


def _join(left: np.ndarray, right: np.ndarray, left_words: int) -> np.ndarray:
    """Sums of windows of a + b words from sums of a and of b words."""
    shift = np.uint64(pow(int(_STEP), left_words, 1 << 64))
    out = left.copy()
    out[:len(left) - left_words] += right[left_words:] * shift
    return out


def window_sums(hashes: np.ndarray, size: int) -> np.ndarray:
    """Unmixed hash of the ``size`` words from each word on; the last size - 1 are incomplete.

    Built from windows of doubling length, so the cost grows with log(size).
    """
    done, total, power, length = None, 0, hashes, 1
    while True:
        if size & length:
            done = power if done is None else _join(done, power, total) if total < len(hashes) else done
            total += length
        if total == size:
            return done
        power = _join(power, power, length) if length < len(hashes) else power
        length *= 2
