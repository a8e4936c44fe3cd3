"""Quality rules whose cutoffs are certified on labelled documents.

Each rule compares one rate of a text (symbols per letter, repeated words, ...) with a cutoff.
Cutoffs are used only if the labelled good documents prove, by an exact binomial bound, that all
rules together reject at most a small share of the good documents in that stratum (by default,
language). Texts are measured and judged by DataFrame expressions; the driver only sees how many
labelled texts fall between the same cutoffs.

Testing: the rules are tightened one cutoff at a time, in one order for all strata, and each setting
of all the rules rejects what the one before it rejects. For a stratum with n good documents of which
a setting rejects k, the hypothesis "it rejects a share of alpha or more" has the p-value
P(Binomial(n, alpha) <= k). Testing stops at the first failure, which needs no further correction.
The order is learned from texts that are not tested: the bad ones, and half of the good ones where a
stratum has plenty. Across strata the level is divided, and a stratum that passes every setting leaves
its part to the others (Holm). Strata with too few good documents for that are tested as one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from homesift.llm.common import free_name, read_table, saved, text_or_empty, words_of
from homesift.operators.relational import broadcast_if_small

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Stands for "no cutoff of the rule rejects the text".
NO_CUTOFF = 1 << 20

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_lines"]


@dataclass(frozen=True)
class Rule:
    """Rejects a text when ``part / whole`` exceeds a cutoff; cutoffs run from loose to tight."""

    name: str
    part: str
    whole: str
    cutoffs: tuple[float, ...]


RULES = (
    Rule("symbols", "n_symbols", "word_chars", (0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05)),
    Rule("marks", "n_marks", "n_words", (1.5, 1.0, 0.8, 0.6, 0.4, 0.2)),
    Rule("repeated_words", "n_repeat_words", "n_words", (0.9, 0.7, 0.5, 0.3, 0.2)),
    Rule("repeated_lines", "n_dup_lines", "n_lines", (0.9, 0.7, 0.5, 0.3)),
)


def _repeat_cover(windows: Column, sorted_windows: Column) -> Column:
    """Words covered by windows that occur twice or more, from (hash, start) pairs in order."""
    def repeated(pair: Column, i: Column) -> Column:
        return (F.get(sorted_windows, i - 1)["hash"] == pair["hash"]) | (
            F.get(sorted_windows, i + 1)["hash"] == pair["hash"])

    starts = F.sort_array(F.transform(F.filter(sorted_windows, repeated), lambda pair: pair["start"]))
    cover = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda seen, start: F.struct(
            (seen["words"] + start + WINDOW_WORDS - F.greatest(seen["end"], start)).alias("words"),
            (start + WINDOW_WORDS).alias("end"),
        ),
        lambda seen: seen["words"],
    )
    return F.when(sorted_windows.isNull(), F.lit(0)).otherwise(cover).cast("long")


def measure(docs: DataFrame, text: str = "text") -> tuple[DataFrame, str]:
    """Add one struct column with the counts of each text; returns the frame and its name.

    A null text counts as empty: every count is 0. Repeated word windows are found inside the
    row by sorting 64-bit window hashes, so no row is ever exploded into its words.
    """
    out = free_name(docs.columns, "text_counts")
    names = {n: free_name([*docs.columns, out], f"step_{n}") for n in ("words", "hashes", "windows", "sorted")}
    words, hashes, windows, ordered = (F.col(f"`{names[n]}`") for n in ("words", "hashes", "windows", "sorted"))
    body = text_or_empty(text)

    def window_hash(first: Column, i: Column) -> Column:
        return F.xxhash64(first, *[F.get(hashes, i + j) for j in range(1, WINDOW_WORDS)])

    step = docs.withColumn(names["words"], words_of(F.col(text)))
    step = step.withColumn(names["hashes"], F.transform(words, lambda w: F.xxhash64(w)))
    step = step.withColumn(names["windows"], F.when(
        F.size(hashes) >= WINDOW_WORDS,
        F.slice(F.transform(hashes, window_hash), 1, F.greatest(F.size(hashes) - (WINDOW_WORDS - 1), F.lit(1))),
    ))
    step = step.withColumn(names["sorted"], F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))),
    ))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    line_counts = F.transform(F.array(lines), lambda ls: F.struct(
        F.size(ls).alias("all"), F.size(F.array_distinct(ls)).alias("distinct")))[0]
    counts = F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _repeat_cover(windows, ordered).alias("n_repeat_words"),
        F.regexp_count(body, F.lit(r"[!|]")).cast("long").alias("n_marks"),
        line_counts.alias("lines"),
    )
    step = step.withColumn(out, counts).drop(*names.values())
    flat = F.col(f"`{out}`")
    return step.withColumn(out, F.struct(
        *[flat[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_repeat_words", "n_marks")],
        (flat["lines"]["all"] - flat["lines"]["distinct"]).cast("long").alias("n_dup_lines"),
        flat["lines"]["all"].cast("long").alias("n_lines"),
    )), out


def base_failed(counts: Column) -> Column:
    """Too short, or too many words in repeated windows."""
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])


def _rate(counts: Column, rule: Rule) -> Column:
    whole = counts[rule.whole]
    return F.when(whole > 0, counts[rule.part] / whole).otherwise(F.lit(0.0))


def texts_needed(risk: float, level: float) -> int:
    """Good texts that certify a setting at ``level`` if it rejects none of them."""
    return math.ceil(math.log(level) / math.log1p(-risk))


def _binomial_tail(n: int, k: int, risk: float) -> float:
    """P(Binomial(n, risk) <= k), or 1 where k is no less than expected and nothing can be proved."""
    if k >= n * risk:
        return 1.0
    i = np.arange(1, k + 1)
    steps = np.log((n - i + 1) / i) + math.log(risk) - math.log1p(-risk)
    return float(np.exp(n * math.log1p(-risk) + np.concatenate([[0.0], np.cumsum(steps)])).sum())


def _tightening_order(first: np.ndarray, bad: np.ndarray, good: np.ndarray) -> list[tuple[int, int]]:
    """(rule, cutoff) in the order in which the cutoffs come into force.

    ``first`` holds the loosest cutoff of each rule that rejects a kind of text, ``bad`` and ``good``
    how many texts of the kind there are. Next comes always the cutoff that rejects the most
    further bad texts for each further good one; it ends when the good would outweigh the bad.
    """
    order: list[tuple[int, int]] = []
    left = np.ones(len(first), bool)
    while (left & (bad > 0)).any():
        choices = []
        for rule, cutoff in enumerate(first[left & (bad > 0)].min(axis=0)):
            new = left & (first[:, rule] <= cutoff)
            gain, loss = bad[new].sum() / bad.sum(), good[new].sum() / max(good.sum(), 1)
            if cutoff < NO_CUTOFF and gain > loss:
                choices.append((gain / (loss + 1 / (good.sum() + 1)), rule, int(cutoff)))
        if not choices:
            break
        _, rule, cutoff = max(choices, key=lambda choice: choice[0])
        order.append((rule, cutoff))
        left &= first[:, rule] > cutoff
    return order


def certified_cutoffs(
    labelled: DataFrame,
    counts: str,
    good: str,
    stratum: str,
    fingerprint: str,
    risk: float = 0.01,
    error: float = 0.05,
    rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """One row per stratum and certified rule: ``stratum``, ``rule``, ``cutoff``.

    ``labelled`` holds every labelled row with its counts, a 0/1 ``good`` flag and a
    ``fingerprint`` of its text: copies are not independent evidence, so each text counts once.
    Rows with a null label are left out, and so are texts that fail the base rules, which no cutoff
    can change; a null stratum is a stratum of its own. Among the certified settings, the one with
    the widest gap between rejected bad and rejected good documents is taken, and of equals the
    loosest. Where strata are tested as one, the bound holds for all of them together, and a
    stratum takes no setting that rejects more than the allowed share of its own good documents.
    If they have too few good documents even together, they get no rows, and so reject nothing.
    """
    c = F.col(f"`{counts}`")
    names = [f"first_{i}" for i in range(len(rules))]
    # Cutoffs run from loose to tight, so the first that rejects a text follows those that do not.
    firsts = [sum(((_rate(c, r) <= cut).cast("int") for cut in r.cutoffs), F.lit(0)) for r in rules]
    kinds = (labelled.where(F.col(good).isNotNull() & ~base_failed(c))
             .groupBy(F.col(stratum).alias("stratum"), F.col(fingerprint).alias("copy"))
             .agg(F.min(good).alias("good"), *[F.min(first).alias(n) for first, n in zip(firsts, names, strict=True)])
             .groupBy("stratum", "good", (F.xxhash64("copy") % 2 == 0).alias("spare"), *names)
             .agg(F.count(F.lit(1)).alias("n")).collect())
    found = _certify(kinds, names, risk, error, rules) if kinds else []
    schema = StructType([StructField("stratum", labelled.schema[stratum].dataType),
                         StructField("rule", StringType()), StructField("cutoff", DoubleType())])
    columns = [pa.array([row[i] for row in found], to_arrow_type(f.dataType)) for i, f in enumerate(schema)]
    return labelled.sparkSession.createDataFrame(pa.table(columns, names=schema.names), schema)


def _certify(kinds: list, names: list[str], risk: float, error: float, rules: tuple[Rule, ...]) -> list[tuple]:
    """(stratum, rule, cutoff) from the number of labelled texts of each kind."""
    strata = sorted({k["stratum"] for k in kinds}, key=lambda s: (s is None, s))
    of = np.array([strata.index(k["stratum"]) for k in kinds])
    n, is_good, spare = (np.array([k[f] for k in kinds]) for f in ("n", "good", "spare"))
    first = np.array([[k[f] if k[f] < len(r.cutoffs) else NO_CUTOFF for f, r in zip(names, rules, strict=True)] for k in kinds])
    good, bad = n * (is_good == 1), n * (is_good == 0)
    needed = texts_needed(risk, error / len(strata))
    plenty = np.bincount(of, good * ~spare, len(strata)) >= needed
    tested = good * ~(spare & plenty[of])
    order = _tightening_order(first, bad, good - tested)
    # The step of the order at which a text is first rejected; len(order) if none rejects it.
    step = np.full(len(kinds), len(order))
    for i, (rule, cutoff) in reversed(list(enumerate(order))):
        step[first[:, rule] <= cutoff] = i

    def rejected(texts: np.ndarray) -> np.ndarray:
        return np.cumsum(np.bincount(step, texts, len(order) + 1))[:len(order)]

    small = np.bincount(of, tested, len(strata)) < needed
    groups = [[s] for s in range(len(strata)) if not small[s]] + ([list(np.flatnonzero(small))] if small.any() else [])
    p_values = []
    for group in groups:
        texts = tested * np.isin(of, group)
        p_values.append([_binomial_tail(int(texts.sum()), int(k), risk) for k in rejected(texts)])
    open_groups = len(groups)
    while open_groups:
        level = error / open_groups
        still_open = sum(any(p > level for p in ps) for ps in p_values)
        if still_open == open_groups:
            break
        open_groups = still_open
    found = []
    for group, ps in zip(groups, p_values, strict=True):
        passed = next((i for i, p in enumerate(ps) if p > level), len(ps))
        inside = np.isin(of, group)
        gap = rejected(bad * inside) / max((bad * inside).sum(), 1) - rejected(good * inside) / max((good * inside).sum(), 1)
        for s in group:
            own = good * (of == s)
            usable = [i for i in range(passed) if rejected(own)[i] <= risk * own.sum() and gap[i] > 0]
            if usable:
                best = max(usable, key=lambda i: (gap[i], -i))
                cutoffs = dict(order[:best + 1])
                found += [(strata[s], rules[r].name, rules[r].cutoffs[i]) for r, i in sorted(cutoffs.items())]
    return found


def judge(measured: DataFrame, counts: str, cutoffs: DataFrame, stratum: str,
          rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, str]:
    """Add a boolean column: whether the row passes the base rules and every certified cutoff."""
    kept, key, by_rule = (free_name(measured.columns, n) for n in ("kept", "rule_stratum", "rule_cutoffs"))
    per_stratum = broadcast_if_small(cutoffs.groupBy(F.col("stratum").alias(key)).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias(by_rule)))
    joined = measured.join(per_stratum, F.col(f"`{stratum}`").eqNullSafe(F.col(key)), "left")
    c = F.col(f"`{counts}`")
    rejected = base_failed(c)
    for rule in rules:
        rejected = rejected | F.coalesce(_rate(c, rule) > F.col(by_rule)[rule.name], F.lit(False))
    return joined.withColumn(kept, ~rejected).drop(key, by_rule), kept


def _cutoffs_from_labels(measured: DataFrame, counts: str, copy: str, labels: DataFrame) -> DataFrame:
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("label_good"))
    rows = measured.select("doc_id", F.col("lang").alias("label_stratum"), counts, F.col(copy).alias("label_copy"))
    return certified_cutoffs(rows.join(good, "doc_id"), counts, "label_good", "label_stratum", "label_copy")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and the verdict of every document: kept, or rejected by a base or certified rule."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    measured, counts = measure(docs)
    stats = saved(measured.withColumn("copy", F.xxhash64("text")).drop("text"), "quality-counts")
    cutoffs = _cutoffs_from_labels(stats, counts, "copy", read_table(spark, tables_dir, "labels"))
    judged, kept = judge(stats, counts, cutoffs, "lang")
    c = F.col(counts)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *[c[n].alias(n) for n in names],
                         base_failed(c).alias("base_failed"), F.col(kept).alias("kept"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass, with their columns unchanged.

    The texts are saved once together with their counts: cutoffs are then learned from the
    small columns alone, and the verdict applies row by row, without moving a text again.
    """
    measured, counts = measure(docs)
    copy = free_name(measured.columns, "text_copy")
    rows = saved(measured.withColumn(copy, F.xxhash64("text")), "quality-documents")
    cutoffs = _cutoffs_from_labels(rows, counts, copy, read_table(spark, tables_dir, "labels"))
    judged, kept = judge(rows, counts, cutoffs, "lang")
    return judged.where(F.col(kept)).select(*[F.col(f"`{c}`") for c in docs.columns])
