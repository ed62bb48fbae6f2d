"""A text quality classifier learned from trusted positives and unlabelled text.

Only good texts are trusted as labelled; everything else is a mixture of good and
bad. The classifier minimises the non-negative unbiased risk of that setting
(Kiryo et al., 2017): the loss of unlabelled text as negative, less the share that
good texts explain under the class prior, may not fall below zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.batches import record_batch, slices

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
SHAPE = ("length", "upper", "digits", "spaces", "newlines", "beyond_ascii", "control", "word_length", "distinct_words",
         "distinct_lines", "words_per_line", "marked_words", "capital_words", "longest_word", "repeated_words", "word_variety")
N_FEATURES = len(PUNCTUATION) + len(SHAPE)


def features(text: str) -> list[float]:
    """How a whole text is written: rates of each punctuation mark, shape of words and lines.

    None of them depends on the text's language or topic. An empty text gives zeros.
    """
    if not text:
        return [0.0] * N_FEATURES
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = text.split(), text.split("\n")
    n_words = max(1, len(words))
    rates = np.log1p(1000 * counts[list(PUNCTUATION)] / len(data))
    return [*rates, np.log1p(len(data)), counts[65:91].sum() / len(data), counts[48:58].sum() / len(data),
            counts[32] / len(data), np.log1p(1000 * counts[10] / len(data)), counts[128:].sum() / len(data),
            (counts[:9].sum() + counts[14:32].sum()) / len(data), np.log1p(len(data) / n_words),
            len(set(words)) / n_words, len(set(lines)) / len(lines), np.log1p(n_words / len(lines)),
            sum(not word[-1].isalnum() for word in words) / n_words, sum(map(str.isupper, words)) / n_words,
            np.log1p(max(map(len, words), default=0)), sum(map(str.__eq__, words, words[1:])) / n_words,
            np.log(max(1, len(set(words))) / n_words ** 0.7)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class PositiveUnlabelledModel:
    """A linear model under logistic loss, fitted by the non-negative risk estimator."""

    def __init__(self, prior: float, steps: int = 3000, rate: float = 0.05, decay: float = 1e-4):
        self.prior, self.steps, self.rate, self.decay = prior, steps, rate, decay
        self.mean, self.scale, self.weights = 0.0, 1.0, np.zeros(N_FEATURES + 1)  # not fitted: every text scores 0.5

    def fit(self, positive: np.ndarray, unlabelled: np.ndarray) -> PositiveUnlabelledModel:
        self.mean, self.scale = unlabelled.mean(0), unlabelled.std(0) + 1e-6
        p, u = self._inputs(positive), self._inputs(unlabelled)
        weights, first, second = np.zeros(p.shape[1]), 0.0, 0.0
        for step in range(1, self.steps + 1):
            score_p, score_u = p @ weights, u @ weights
            negative_risk = np.logaddexp(0, score_u).mean() - self.prior * np.logaddexp(0, score_p).mean()
            of_negative = _sigmoid(score_u) @ u / len(u) - self.prior * (_sigmoid(score_p) @ p) / len(p)
            if negative_risk >= 0:
                slope = of_negative - self.prior * (_sigmoid(-score_p) @ p) / len(p)
            else:  # below zero the estimate overfits: step back until it no longer is
                slope = -of_negative
            slope = slope + self.decay * weights
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
            weights = weights - self.rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        self.weights = weights
        return self

    def _inputs(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([np.clip((x - self.mean) / self.scale, -6, 6), np.ones((len(x), 1))])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that each row is positive."""
        return _sigmoid(self._inputs(x) @ self.weights)


def text_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``features`` of every whole text; null counts as empty."""
    out = pa.schema([("id", pa.int64()), ("features", pa.list_(pa.float64()))])

    def run(batches):
        for part in slices(batches, "text"):
            yield record_batch(out, (part.column("id"), list(map(features, part.column("text").to_pylist()))))

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(run, "id long, features array<double>").withColumnRenamed("id", id_col)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
                sample_rows: int = 20_000) -> PositiveUnlabelledModel:
    """Fit on at most ``sample_rows`` positives and as many unlabelled texts, chosen by a hash of their id.

    The class prior is the share of label 1 among all labelled rows. Labels of 0 serve
    nothing else. Null labels are ignored. Without any positive, as when there are no
    documents, nothing can be learned and every text scores 0.5.
    """
    def drawn(ids: DataFrame) -> DataFrame:
        return ids.orderBy(F.xxhash64(id_col), id_col).limit(sample_rows)

    known = labels.select(id_col, label_col).where(F.col(label_col).isNotNull())
    prior = known.agg(F.avg((F.col(label_col) == 1).cast("double"))).first()[0]
    chosen = (drawn(known.where(F.col(label_col) == 1).select(id_col)).withColumn("trusted", F.lit(True))
              .unionByName(drawn(docs.select(id_col)).withColumn("trusted", F.lit(False))))
    # The chosen ids are bounded by twice sample_rows, so they may be sent to every task.
    texts = docs.select(id_col, "text").join(F.broadcast(chosen.select(id_col).distinct()), id_col)
    rows = dict(text_features(texts, id_col).toPandas().itertuples(index=False))
    trusted, mixed = [], []
    for doc, is_trusted in chosen.toPandas().itertuples(index=False):
        if doc in rows:
            (trusted if is_trusted else mixed).append(rows[doc])
    if not trusted:
        return PositiveUnlabelledModel(0.5)
    return PositiveUnlabelledModel(min(prior, 0.99)).fit(np.array(trusted), np.array(mixed))


def score_quality(docs: DataFrame, model: PositiveUnlabelledModel, id_col: str = "doc_id", text_col: str = "text",
                  carry: str | None = None) -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher is better) of every whole text.

    A null text counts as empty and gets the score of one. One row comes back per input
    row, repeated rows included. Other columns are not carried, but for the one named
    ``carry``, which comes back as ``row``.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       (F.col(carry) if carry else F.lit(None).cast("int")).alias("row"))

    def run(batches):
        for part in slices(batches, "text"):
            scores = model.score(np.array(list(map(features, part.column("text").to_pylist()))))
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("row"), pa.array(scores, pa.float64())],
                                             names=["id", "row", "score"])

    scored = rows.mapInArrow(run, rows.select("id", "row", F.lit(0.0).alias("score")).schema)
    return (scored if carry else scored.drop("row")).withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """Every fifth document by a checksum of its id: never learned from, kept to measure the classifier."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


ACCEPTED = 0.3  # documents that score less are rejected


def document_quality(spark: SparkSession, base: str, threshold: float = ACCEPTED) -> DataFrame:
    """Quality score of every document, learned from the labels of documents that aren't held out."""
    documents, labels = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_quality(documents.where(~held_out()), labels.where(~held_out()))
    return score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
