"""Words that repeat periodically in a text: loops of a generator, pasted rows, broken templates.

A run is a stretch of words with period p (every word equals the one p places on) that is at least
twice as long as p and can't be extended on either side. All runs of a text are found exactly, in time
n log n, with a suffix array and its table of common prefix lengths:

* Each boundary between neighbouring suffixes splits an interval of suffixes that share D words. Of
  its two parts the smaller one is walked. If the suffix D places further on, or D places back, lies
  in the other part, then two equal blocks of D words stand side by side and the next word breaks the
  period, so this is the last such square of a run.
* The square is moved left for as long as the words before it keep the period; that gives the run.

Texts are handled in slices of about a megabyte as whole arrays. No word of one text equals a word of
another there, so their suffixes never share an interval.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesift.llm.common import free_name
from homesift.llm.word_hashes import Words, mix, slices

MIN_LENGTH = 12
# Suffixes that are walked at a time, which bounds the memory of very repetitive texts.
WALKED = 1 << 21
RUN_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _symbols(words: Words) -> np.ndarray:
    """Numbers of the words, distinct between texts, with a number used nowhere else after each text."""
    n_texts, counts = len(words.ends), words.counts
    text = np.repeat(np.arange(n_texts), counts)
    _, word = np.unique(mix(words.hashes + mix(text.astype(np.uint64))), return_inverse=True)
    symbols = np.empty(len(word) + n_texts, np.int64)
    symbols[np.arange(len(word)) + text] = word + n_texts
    symbols[words.ends + np.arange(n_texts)] = np.arange(n_texts)
    return symbols


def _suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The sorted suffixes, and per k the rank of each suffix by its first 2^k words.

    A rank is the place of the first suffix with those words, so suffixes that are already
    unique keep theirs and only the others are sorted again.
    """
    order = np.argsort(symbols, kind="stable")
    sorted_symbols = symbols[order]
    first = np.flatnonzero(np.diff(sorted_symbols, prepend=-1))
    rank = np.empty(len(symbols), np.int64)
    rank[order] = np.repeat(first, np.diff(first, append=len(symbols)))
    levels, length = [rank], 1
    while True:
        placed = rank[order]
        same = placed[1:] == placed[:-1]
        tied = np.flatnonzero(np.concatenate([same, [False]]) | np.concatenate([[False], same]))
        if not len(tied):
            return order, levels
        suffixes = order[tied]
        key = placed[tied] * len(symbols) + rank[suffixes + length]
        by_key = np.argsort(key, kind="stable")
        key, suffixes = key[by_key], suffixes[by_key]
        order[tied] = suffixes
        new = np.flatnonzero(np.diff(key, prepend=-1))
        rank = rank.copy()
        rank[suffixes] = np.repeat(tied[new], np.diff(new, append=len(key)))
        levels.append(rank)
        length *= 2


def _common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """For each place in the suffix array, the words that its suffix shares with the one before."""
    shared = np.zeros(len(order) + 1, np.int64)
    at = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    left, right = order[at - 1].copy(), order[at].copy()
    for k in range(len(levels) - 1, -1, -1):
        equal = levels[k][left] == levels[k][right]
        left += equal << k
        right += equal << k
    shared[at] = right - order[at]
    return shared


def _parts(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(boundary, start of its left part, end of its right part) of all intervals with a common prefix.

    Both are found by stepping over ranges of falling length whose least common prefix is long enough.
    """
    at = np.flatnonzero(shared)
    depth = shared[at]
    longest = np.diff(np.flatnonzero(shared == 0)).max(initial=1)
    lows = [np.concatenate([shared, [0]])]
    while 1 << len(lows) <= longest:
        low, step = lows[-1], 1 << (len(lows) - 1)
        lows.append(np.minimum(low, np.concatenate([low[step:], np.zeros(step, np.int64)])))
    start, end = at.copy(), at + 1
    for k in range(len(lows) - 1, -1, -1):
        step = 1 << k
        # The left part ends at the nearest equal boundary, so three or more parts are split one by one.
        start -= (lows[k][np.maximum(start - step, 0)] > depth) * step
        end += (lows[k][np.minimum(end, len(shared))] >= depth) * step
    return at, start - 1, end


def find_runs(words: Words, min_length: int = MIN_LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of all runs of at least ``min_length`` words, by text, start and period."""
    symbols = _symbols(words)
    order, levels = _suffix_array(symbols)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    shared = _common_prefixes(order, levels)
    at, start, end = _parts(shared)
    left_is_smaller = at - start <= end - at
    walk_from, walked = np.where(left_is_smaller, start, at), np.where(left_is_smaller, at - start, end - at)
    other_from, other_to = np.where(left_is_smaller, at, start), np.where(left_is_smaller, end, at)
    total = np.cumsum(walked)
    squares, first = [], 0
    while first < len(at):
        last = max(first + 1, int(np.searchsorted(total, total[first] - walked[first] + WALKED, side="right")))
        size = walked[first:last]
        which = np.repeat(np.arange(first, last), size)
        inner = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size)
        suffix, depth = order[walk_from[which] + inner], shared[at[which]]
        for partner, begin in ((suffix + depth, suffix), (suffix - depth, suffix - depth)):
            found = place[np.clip(partner, 0, len(order) - 1)]
            hit = (partner >= 0) & (found >= other_from[which]) & (found < other_to[which])
            squares.append(np.stack([begin[hit], depth[hit]]))
        first = last
    begin, period = np.concatenate(squares, axis=1) if squares else np.zeros((2, 0), np.int64)
    stop = begin + 2 * period
    begin = begin.copy()
    for k in range(len(levels) - 1, -1, -1):
        before = np.maximum(begin - (1 << k), 0)
        keeps = (begin >= 1 << k) & (levels[k][before] == levels[k][before + period])
        begin -= keeps << k
    long = stop - begin >= min_length
    begin, stop, period = begin[long], stop[long], period[long]
    # A run with period p also shows up with 2p, 3p and so on; the smallest is its period.
    by_stretch = np.lexsort((period, stop, begin))
    begin, stop, period = begin[by_stretch], stop[by_stretch], period[by_stretch]
    new = np.ones(len(begin), bool)
    new[1:] = (begin[1:] != begin[:-1]) | (stop[1:] != stop[:-1])
    begin, stop, period = begin[new], stop[new], period[new]
    text_starts = words.ends - words.counts + np.arange(len(words.ends))
    text = np.searchsorted(text_starts, begin, side="right") - 1
    by_place = np.lexsort((period, begin))
    return tuple(a[by_place] for a in (text, begin - text_starts[text], stop - begin, period))


def collapse_runs(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH) -> tuple[DataFrame, str, str]:
    """Add all runs of each text, and the text without the repeats; also returns the two column names.

    A word goes if any run holds it after that run's first period. The words that stay are joined by
    single spaces. A null or blank text has no runs and becomes empty. Rows are judged one by one, so
    repeated rows get equal results; all rows and columns stay, and a new column gets underscores
    where its name is taken.
    """
    runs = free_name(docs.columns, "runs")
    collapsed = free_name([*docs.columns, runs], "collapsed")
    found = free_name([*docs.columns, runs, collapsed], "found")
    run_kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf(f"runs {RUN_TYPE}, collapsed string")
    def search(texts: pa.Array) -> pa.Array:
        parts = [_search_slice(texts.slice(first, last - first), words, min_length) for first, last, words in slices(texts)]
        counts = np.concatenate([[0], *[p[0] for p in parts]])
        columns = [np.concatenate([np.zeros(0, np.int64), *[p[1][k] for p in parts]]) for k in range(3)]
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.StructArray.from_arrays(
            [pa.array(c, pa.int64()) for c in columns], fields=list(run_kind)))
        kept = pa.array([t for p in parts for t in p[2]], pa.string())
        return pa.StructArray.from_arrays([lists, kept], ["runs", "collapsed"])

    out = docs.withColumn(found, search(F.col(text)))
    return out.withColumn(runs, F.col(found)["runs"]).withColumn(collapsed, F.col(found)["collapsed"]).drop(found), runs, collapsed


def _search_slice(texts: pa.Array, words: Words, min_length: int) -> tuple[np.ndarray, list[np.ndarray], list[str]]:
    """(runs per text, their columns, the collapsed texts) of one slice."""
    text, start, length, period = find_runs(words, min_length)
    counts = np.bincount(text, minlength=len(texts))
    # Each run opens at its second period and closes at its end; a word with more opened than closed goes.
    offset = (words.ends - words.counts)[text]
    opened = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(opened, offset + start + period, 1)
    np.add.at(opened, offset + start + length, -1)
    stays = np.cumsum(opened)[:-1] == 0
    return counts, [start, length, period], list(_kept_texts(texts, words, counts, stays))


def _kept_texts(texts: pa.Array, words: Words, counts: np.ndarray, stays: np.ndarray) -> Iterator[str]:
    ends = words.ends.tolist()
    for i, value in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        # Bytes are split at exactly the six ASCII white-space characters.
        found = (value or b"").split()
        if counts[i]:
            found = compress(found, stays[ends[i] - len(found):ends[i]].tolist())
        yield b" ".join(found).decode()


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest run, and digests of all runs and of the text without repeats.

    The longest run is that of greatest length; of equal ones the first, then that with the smaller
    period. Its columns are null for a document without runs. ``exponent_milli`` says how often the
    period fits into the run, in thousandths.
    """
    found, runs, collapsed = collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"], -r["start"], -r["period"], r["start"], r["period"])))
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2(F.col(collapsed), 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", F.col("longest.start").alias("start"), F.col("longest.length").alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
