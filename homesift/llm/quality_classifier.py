"""Document quality by attention-based multiple-instance learning.

Labels are given per document, but what makes a text bad often stands in a part of it. Every text is
cut into passages, every passage is encoded as numbers, and a small network learns gated attention
weights: which passages matter for the document's label. The attention-weighted mean of the encoded
passages is then scored by a logistic unit. The network has a few thousand parameters and is
trained on a bounded sample of labelled documents; scoring runs over all texts in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homesift.llm.common import free_name, read_table
from homesift.llm.word_hashes import slices, text_buffers, window_sums

PASSAGE_WORDS = 64
HASHED = 64
TRAINING_TEXTS = 6_000
TRAINING_BYTES = 64 << 20
LONGEST_TRAINING_TEXT = 4 << 20
HIDDEN = 16
EPOCHS = 60
SEED = 7

# Counted bytes of a passage: classes of characters that ordinary prose holds in steady shares.
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:?", b"!", b"|",
            b"#*$%&<>", b"@/\\_=+~^", b"\"'()[]{}-", b"\n", bytes(range(128, 256))]
_CLASS_OF = np.full(256, len(_CLASSES), np.intp)
for _number, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members)] = _number
N_CLASSES = len(_CLASSES) + 1
N_FEATURES = N_CLASSES + 4 + HASHED


def encode_passages(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(features, text number) of all passages, for a slice of texts at a time.

    A passage is 64 words in a row, the last one of a text may be shorter; a text without words is
    one passage of zeros. Features are the shares of character classes, the mean word length, the
    shares of words and word pairs that repeat within the passage, and hashed word counts.
    """
    data, offsets = text_buffers(texts)
    for first, last, words in slices(texts):
        counts = words.counts
        n_passages = np.maximum(-(-counts // PASSAGE_WORDS), 1)
        text_of = np.repeat(np.arange(first, last), n_passages)
        begin = np.cumsum(n_passages) - n_passages
        place = np.repeat(counts, counts) - words.left_in_text()
        passage = np.repeat(begin, counts) + place // PASSAGE_WORDS
        n = len(text_of)
        size = np.maximum(np.bincount(passage, minlength=n), 1)[:, None]
        features = np.zeros((n, N_FEATURES), np.float32)

        # A passage reaches from its first word to that of the next one; the first and last also hold the text's margins.
        low, high = offsets[first], offsets[last]
        begins = np.append(offsets[first:last][text_of - first] - low, high - low)
        later = np.flatnonzero(np.arange(n) > begin[text_of - first])
        begins[later] = words.starts[(words.ends - counts)[text_of[later] - first] + (later - begin[text_of[later] - first]) * PASSAGE_WORDS]
        lengths = np.diff(begins)
        passage_of_byte = np.repeat(np.arange(n), lengths)
        classes = np.bincount(passage_of_byte * N_CLASSES + _CLASS_OF[data[low:high]], minlength=n * N_CLASSES)
        features[:, :N_CLASSES] = classes.reshape(n, N_CLASSES) / np.maximum(lengths, 1)[:, None]
        features[:, N_CLASSES] = (lengths / size[:, 0]).clip(0, 40) / 10

        if len(passage):
            # The last word of a passage stands alone.
            pairs = np.where(np.diff(passage, append=-1) == 0, window_sums(words.hashes, 2), words.hashes)
            for column, values in ((1, words.hashes), (2, pairs)):
                keys = _distinct_per_passage(passage, values)
                features[:, N_CLASSES + column] = 1 - np.bincount(keys, minlength=n) / size[:, 0]
            features[:, N_CLASSES + 3] = np.log1p(size[:, 0]) / 4
            slot = (words.hashes >> np.uint64(58)).astype(np.intp)
            features[:, N_CLASSES + 4:] = np.bincount(passage * HASHED + slot, minlength=n * HASHED).reshape(n, HASHED) / size
        yield features, text_of


def _distinct_per_passage(passage: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The passage number of each distinct (passage, value)."""
    order = np.lexsort((values, passage))
    p, v = passage[order], values[order]
    new = np.ones(len(p), bool)
    new[1:] = (p[1:] != p[:-1]) | (v[1:] != v[:-1])
    return p[new]


class AttentionModel:
    """Gated attention over passages, then a logistic score of the weighted mean encoding."""

    def __init__(self, seed: int = SEED):
        random = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(N_FEATURES, np.float32), np.ones(N_FEATURES, np.float32)
        self.weights = {
            "encode": random.normal(0, 0.1, (N_FEATURES, HIDDEN)), "encode_bias": np.zeros(HIDDEN),
            "attend": random.normal(0, 0.3, (HIDDEN, HIDDEN)), "gate": random.normal(0, 0.3, (HIDDEN, HIDDEN)),
            "pick": random.normal(0, 0.3, HIDDEN), "score": random.normal(0, 0.3, HIDDEN), "bias": np.zeros(1),
        }

    def _forward(self, features: np.ndarray, bag: np.ndarray, n: int) -> dict[str, np.ndarray]:
        w = self.weights
        x = (features - self.mean) / self.scale
        encoded = np.tanh(x @ w["encode"] + w["encode_bias"])
        attend, gate = np.tanh(encoded @ w["attend"]), 1 / (1 + np.exp(-(encoded @ w["gate"])))
        raw = np.exp(np.clip((attend * gate) @ w["pick"], -30, 30))
        share = raw / np.bincount(bag, weights=raw, minlength=n)[bag]
        mean = np.zeros((n, HIDDEN))
        np.add.at(mean, bag, share[:, None] * encoded)
        score = 1 / (1 + np.exp(-np.clip(mean @ w["score"] + w["bias"], -30, 30)))
        return {"x": x, "encoded": encoded, "attend": attend, "gate": gate, "share": share, "mean": mean, "score": score}

    def predict(self, features: np.ndarray, bag: np.ndarray, n: int) -> np.ndarray:
        """The score of each of ``n`` bags; ``bag`` numbers the bag of each passage from 0."""
        return self._forward(features, bag, n)["score"]

    def fit(self, features: np.ndarray, bag: np.ndarray, good: np.ndarray, epochs: int = EPOCHS, batch: int = 256) -> None:
        """Adam on the log loss, with both classes weighted alike. ``bag`` is sorted."""
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        random = np.random.default_rng(SEED)
        balance = np.where(good == 1, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
        first = np.searchsorted(bag, np.arange(len(good) + 1))
        moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(good))
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                rows = np.concatenate([np.arange(first[b], first[b + 1]) for b in chosen])
                own = np.repeat(np.arange(len(chosen)), first[chosen + 1] - first[chosen])
                step += 1
                for name, slope in self._slopes(features[rows], own, good[chosen], balance[chosen]).items():
                    m, v = moment[name]
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope**2 - v)
                    self.weights[name] -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def _slopes(self, features: np.ndarray, bag: np.ndarray, good: np.ndarray, balance: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(features, bag, len(good))
        error = balance * (f["score"] - good) / len(good)
        to_mean = error[:, None] * w["score"]
        to_share = (to_mean[bag] * f["encoded"]).sum(axis=1)
        around = np.bincount(bag, weights=f["share"] * to_share, minlength=len(good))
        to_raw = f["share"] * (to_share - around[bag])
        to_attend = to_raw[:, None] * w["pick"] * f["gate"] * (1 - f["attend"] ** 2)
        to_gate = to_raw[:, None] * w["pick"] * f["attend"] * f["gate"] * (1 - f["gate"])
        to_encoded = f["share"][:, None] * to_mean[bag] + to_attend @ w["attend"].T + to_gate @ w["gate"].T
        inner = to_encoded * (1 - f["encoded"] ** 2)
        decay = 1e-4
        return {
            "encode": f["x"].T @ inner + decay * w["encode"], "encode_bias": inner.sum(axis=0),
            "attend": f["encoded"].T @ to_attend, "gate": f["encoded"].T @ to_gate,
            "pick": (f["attend"] * f["gate"]).T @ to_raw, "score": f["mean"].T @ error + decay * w["score"],
            "bias": error.sum(keepdims=True),
        }


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", good: str = "good",
          sample: int = TRAINING_TEXTS, sample_bytes: int = TRAINING_BYTES, longest: int = LONGEST_TRAINING_TEXT) -> AttentionModel:
    """Fit on at most ``sample`` labelled texts, half of each label where there are enough.

    ``labels`` has the columns ``doc_id`` and ``good`` (0 or 1); rows with a null in either are ignored,
    and of several labels of an id or a text the lowest counts. The sample is the labelled texts with
    the smallest hashes, each distinct text once, so it is the same on every run. It is chosen from ids,
    hashes and sizes alone; only the chosen texts are then encoded, with all their passages, and only
    those encodings reach the driver. To bound them, a sample ends at ``sample_bytes`` and leaves out
    texts of over ``longest`` bytes. With no labels at all, every score is 0.5.
    """
    model = AttentionModel()
    own = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(doc_id).alias("id"), F.xxhash64(own).alias("copy"), own.alias("text"))
    known = labels.dropna(subset=[doc_id, good]).groupBy(F.col(doc_id).alias("id")).agg(F.min(good).cast("int").alias("good"))
    once = (texts.select("id", "copy", F.octet_length("text").alias("size")).where(F.col("size") <= longest).join(known, "id")
            .groupBy("copy").agg(F.min("good").alias("good"), F.min("id").alias("id"), F.max("size").alias("size")))
    before = Window.partitionBy("good").orderBy("copy").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Each label has at most half the sample left here, so the window sorts a few thousand short rows.
    halves = [once.where(F.col("good") == label).orderBy("copy").limit(sample // 2) for label in (0, 1)]
    chosen = halves[0].unionAll(halves[1]).withColumn("sum", F.sum("size").over(before)).where(F.col("sum") <= sample_bytes // 2)
    picked = texts.join(F.broadcast(chosen.select("id", "copy", "good")), ["id", "copy"]).select("copy", "good", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for features, text_of in encode_passages(batch["text"]):
                cuts = np.flatnonzero(np.diff(text_of, prepend=-1))
                rows = batch.select(["copy", "good"]).take(pa.array(text_of[cuts]))
                yield rows.append_column("passages", pa.array([p.tobytes() for p in np.split(features, cuts[1:])], pa.binary()))

    # A repeated row gives its text again; one is enough.
    encoded = {r["copy"]: (r["good"], bytes(r["passages"])) for r in picked.mapInArrow(
        encode, "copy long, good int, passages binary").toLocalIterator()}
    found = [encoded[copy] for copy in sorted(encoded)]
    if not found:
        model.weights["score"] = np.zeros(HIDDEN)
        return model
    bags = [np.frombuffer(p, np.float32).reshape(-1, N_FEATURES) for _, p in found]
    model.fit(np.concatenate(bags), np.repeat(np.arange(len(bags)), [len(b) for b in bags]), np.array([g for g, _ in found]))
    return model


def score_texts(docs: DataFrame, model: AttentionModel, text: str = "text") -> tuple[DataFrame, str]:
    """Add the probability that each whole text is good; null texts are scored as empty ones."""
    out = free_name(docs.columns, "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = free_name(docs.columns, "scored_text")

    @F.pandas_udf("double")
    def scored(texts):
        import pandas as pd

        values = pa.array(texts, pa.string())
        scores = np.zeros(len(values))
        for features, text_of in encode_passages(values):
            first = text_of[0]
            n = text_of[-1] - first + 1
            scores[first:first + n] = shared.value.predict(features, text_of - first, n)
        # Matrix products differ in the last digits with a text's place in its batch.
        return pd.Series(scores.round(9))

    return docs.withColumn(place, F.coalesce(F.col(text), F.lit(""))).withColumn(out, scored(F.col(place))).drop(place), out


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by a checksum of the id, that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, and whether it was held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    model = train(docs.where(~held_out(F.col("doc_id"))), labels)
    scored, score = score_texts(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col(score).alias("score"),
                         (F.col(score) >= 0.5).cast("int").alias("predicted"))
