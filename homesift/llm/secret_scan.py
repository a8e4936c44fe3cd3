"""Secrets in texts: fixed patterns, and formats inferred from the credentials that those find.

The fixed patterns (a value assigned to a key word, an access key id, a long hex string) are
precise but miss credentials in free text or of other alphabets. Their own finds are labelled
examples. A prefix tree of these examples is turned into a probabilistic automaton by merging
states whose continuations are statistically compatible, and every credential-like string of every
text is scored by its likelihood under that automaton against ordinary text. Strings that fit a
known format much better than ordinary text are reported as well.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homesift.llm.common import free_name, read_table, saved

# kind, pattern, group whose length counts, fewest characters
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
]
KINDS = [kind for kind, *_ in PATTERNS]
FORMAT = "format"

# Strings of the credential alphabet with both letters and digits; shorter ones carry no format.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
EXAMPLES_PER_KIND = 2_000
MERGE_LEVEL = 0.05
MIN_GAIN = 1.0
# Bounds of the sample that formats are learned from: characters of one example, and of all of a kind.
LONGEST_EXAMPLE = 4_096
SAMPLE_CHARACTERS = 400_000

SPAN = "array<struct<kind:string,start:int,end:int>>"


def _class(char: str) -> str:
    """Format symbols: digits, the letters of hex, other lower and upper case, each sign itself."""
    if char.isdigit():
        return "0"
    if "a" <= char <= "f":
        return "a"
    if "a" <= char <= "z":
        return "z"
    if "A" <= char <= "Z":
        return char if char in "AKI" else "Z"
    return char


class Automaton:
    """A probabilistic automaton learned from strings by merging prefix-tree states.

    ``count`` is how often a state was reached, ``stop`` how often a string ended there, ``next``
    its transitions as symbol -> [state, count]. Merged states form loops, so strings of any length
    are scored to their end.
    """

    def __init__(self, strings: list[str]):
        self.count, self.stop, self.next = [0], [0], [{}]
        for string in strings:
            state = 0
            for char in string:
                self.count[state] += 1
                step = self.next[state].setdefault(_class(char), [len(self.count), 0])
                if step[0] == len(self.count):
                    self.count.append(0)
                    self.stop.append(0)
                    self.next.append({})
                step[1] += 1
                state = step[0]
            self.count[state] += 1
            self.stop[state] += 1
        self._merge_states()

    def _differ(self, hits_a: int, n_a: int, hits_b: int, n_b: int) -> bool:
        """Whether two observed shares differ by more than the Hoeffding bound allows."""
        if not n_a or not n_b:
            return False
        bound = math.sqrt(0.5 * math.log(2 / MERGE_LEVEL)) * (1 / math.sqrt(n_a) + 1 / math.sqrt(n_b))
        return abs(hits_a / n_a - hits_b / n_b) > bound

    def _compatible(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n_a, n_b = self.count[a], self.count[b]
            if self._differ(self.stop[a], n_a, self.stop[b], n_b):
                return False
            for symbol in self.next[a].keys() | self.next[b].keys():
                to_a, to_b = self.next[a].get(symbol), self.next[b].get(symbol)
                if self._differ(to_a[1] if to_a else 0, n_a, to_b[1] if to_b else 0, n_b):
                    return False
                if to_a and to_b and to_a[0] != to_b[0]:
                    todo.append((to_a[0], to_b[0]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the counts of the tree below ``state`` to the automaton from ``into`` on."""
        todo = [(into, state)]
        while todo:
            into, state = todo.pop()
            self.count[into] += self.count[state]
            self.stop[into] += self.stop[state]
            for symbol, (to, n) in self.next[state].items():
                own = self.next[into].get(symbol)
                if own is None:
                    self.next[into][symbol] = [to, n]
                else:
                    own[1] += n
                    todo.append((own[0], to))

    def _merge_states(self) -> None:
        """Red states are final; each blue child of one is merged into a compatible red or turns red."""
        red, kept = [0], {0}
        blue = [(0, symbol) for symbol in self.next[0]]
        while blue:
            blue.sort(key=lambda edge: -self.next[edge[0]][edge[1]][1])
            parent, symbol = blue.pop(0)
            state = self.next[parent][symbol][0]
            if state in kept:
                continue
            match = next((r for r in red if self._compatible(r, state)), None)
            if match is None:
                red.append(state)
                kept.add(state)
            else:
                self.next[parent][symbol][0] = match
                self._fold(match, state)
            blue = [(r, s) for r in red for s, (to, _) in self.next[r].items() if to not in kept]

    def log_likelihood(self, string: str) -> float:
        """Mean log probability per symbol; unseen steps get a small share of their state."""
        state, total = 0, 0.0
        for char in string:
            step = self.next[state].get(_class(char))
            seen = self.count[state] + 1
            total += math.log((step[1] if step else 0.02) / seen)
            state = step[0] if step else state
        return total / len(string)


class Formats:
    """One automaton per kind of labelled credential, and a model of ordinary long strings."""

    def __init__(self, examples: dict[str, list[str]], ordinary: list[str]):
        self.automata = [Automaton(strings) for _, strings in sorted(examples.items()) if len(strings) >= 20]
        pairs, firsts = Counter(), Counter()
        for string in ordinary:
            classes = [_class(c) for c in string]
            pairs.update(zip(classes, classes[1:], strict=False))
            firsts.update(classes[:-1])
        self.pairs, self.firsts = pairs, firsts

    def gain(self, string: str) -> float:
        """How much better, per character, the best format explains the string than ordinary text."""
        if not self.automata:
            return -math.inf
        classes = [_class(c) for c in string]
        plain = sum(math.log((self.pairs[a, b] + 0.1) / (self.firsts[a] + 1.5))
                    for a, b in zip(classes, classes[1:], strict=False)) / max(len(classes) - 1, 1)
        return max(a.log_likelihood(string) for a in self.automata) - plain


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place of the kind in ``KINDS``, end) of every match of the fixed patterns, in order."""
    spans = []
    for rank, (_, pattern, group, least) in enumerate(PATTERNS):
        spans += [(m.start(), rank, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(spans)


def _is_mixed(string: str) -> bool:
    return any(c.isdigit() for c in string) and any(c.isalpha() for c in string)


def format_spans(text: str, formats: Formats, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Further strings that fit an inferred format and lie outside the given spans."""
    found, place = [], 0
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        while place < len(spans) and spans[place][2] <= start:
            place += 1
        if any(s < end and start < e for s, _, e in spans[max(place - 2, 0):place + 3]):
            continue
        if _is_mixed(match[0]) and formats.gain(match[0]) >= MIN_GAIN:
            found.append((start, len(KINDS), end))
    return found


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The credentials that the fixed patterns find, and long ordinary strings of the same texts."""
    for batch in batches:
        kinds, strings = [], []
        for body in batch["text"]:
            text = body.as_py()
            spans = fixed_spans(text)
            for start, rank, end in spans:
                value = text[start:end]
                if KINDS[rank] == "assign":
                    value = re.split(r"[:=]\x20*[\"']?", value, maxsplit=1)[1]
                kinds.append(KINDS[rank])
                strings.append(value)
            if spans:
                ordinary = sorted({w for w in text.split(" ") if len(w) >= 8 and w.isalpha() and w.isascii()})
                kinds += ["ordinary"] * len(ordinary)
                strings += ordinary
        yield pa.record_batch([pa.array(kinds, pa.string()), pa.array(strings, pa.string())], names=["kind", "value"])


def learn_formats(texts: DataFrame, examples_per_kind: int = EXAMPLES_PER_KIND, longest: int = LONGEST_EXAMPLE,
                  characters: int = SAMPLE_CHARACTERS) -> Formats:
    """Automata from a sample of the labelled credentials of each kind, each learned whole.

    The sample holds at most ``examples_per_kind`` distinct ones with ``characters`` characters in all,
    none of over ``longest``. They are those with the smallest hash, so the sample is repeatable.
    """
    found = saved(texts.mapInArrow(_examples, "kind string, value string").distinct(), "credential-examples")
    kinds = [*KINDS, "ordinary"]
    order = [F.xxhash64("value"), F.col("value")]
    sample = None
    for kind in kinds:
        part = found.where((F.col("kind") == kind) & (F.length("value") <= longest)).orderBy(*order).limit(examples_per_kind)
        # At most ``examples_per_kind`` rows are added up here.
        part = part.withColumn("sum", F.sum(F.length("value")).over(Window.partitionBy("kind").orderBy(*order))).where(F.col("sum") <= characters)
        sample = part if sample is None else sample.unionAll(part)
    by_kind: dict[str, list[str]] = {kind: [] for kind in kinds}
    for row in sample.collect():
        by_kind[row["kind"]].append(row["value"])
    ordinary = by_kind.pop("ordinary")
    return Formats(by_kind, ordinary)


def scan_secrets(docs: DataFrame, text: str = "text") -> tuple[DataFrame, str]:
    """Add the secrets of each text as an array of (kind, start, end); returns frame and column name.

    Places are in characters, the end is exclusive, and the order is by start, then kind. Kinds
    are ``assign``, ``access``, ``hex`` and, for strings found by format alone, ``format``. Spans
    of different kinds may overlap. A null or empty text has none.
    """
    out = free_name(docs.columns, "secrets")
    body = free_name([*docs.columns, out], "text")
    # Formats are learned where a key word or a digit run makes a credential possible at all.
    hints = r"(?i)password|passwd|secret|token|api_?key|AKIA|[0-9a-f]{24}"
    labelled = docs.select(F.col(text).alias("text")).where(F.col("text").rlike(hints))
    formats = docs.sparkSession.sparkContext.broadcast(learn_formats(labelled))

    @F.pandas_udf(SPAN)
    def spans_of(texts):
        import pandas as pd

        kinds, rows = [*KINDS, FORMAT], []
        for value in texts:
            fixed = fixed_spans(value)
            spans = sorted(fixed + format_spans(value, formats.value, fixed))
            rows.append([{"kind": kinds[rank], "start": start, "end": end} for start, rank, end in spans])
        return pd.Series(rows, dtype=object)

    return docs.withColumn(out, spans_of(F.coalesce(F.col(text), F.lit("")))), out


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the secrets of each kind, counted and listed as kind:start:end."""
    found, name = scan_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    secrets = F.col(name)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter(secrets, lambda s: s["kind"] != FORMAT)
    counts = [number(kind) for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"), listed(secrets).alias("spans"))
