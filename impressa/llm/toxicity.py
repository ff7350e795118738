"""Toxicity scores by non-negative positive-unlabelled learning.

A linear model over hashed word features is trained from texts confirmed as
toxic and from unlabelled ones. The risk of calling unlabelled text clean is
corrected by the class prior, and held at zero or above so that the model can't
gain by fitting the toxic texts hidden among the unlabelled ones.
"""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressa.llm.common import read_table, slices, stored, unit_hash

LETTERS = re.compile(r"[^\W\d_]+")
#: Word beginnings of these lengths are features beside the whole word, for inflected forms.
PREFIXES = (5, 6, 7)
#: A feature must occur in so many confirmed texts, and so many times as often as in unlabelled ones.
MIN_TEXTS, MIN_LIFT = 4, 5.0


class Features:
    """Feature numbers of a text: whether it has a word, or a word with some beginning."""

    def __init__(self, bits: int):
        self.mask = (1 << bits) - 1
        self.known: dict[str, list[int]] = {}

    def of_word(self, word: str) -> list[int]:
        forms = {word + "$", *(word[:n] for n in PREFIXES if len(word) >= n)}
        return [zlib.crc32(f.encode()) & self.mask for f in forms]

    def __call__(self, text: str | None) -> np.ndarray:
        if len(self.known) > 50_000:
            self.known.clear()
        found: set[int] = set()
        for word in set(LETTERS.findall((text or "").lower())):
            if word not in self.known:
                self.known[word] = self.of_word(word)
            found.update(self.known[word])
        return np.fromiter(found, np.int32, len(found))


def _sigmoid(z):
    return 0.5 * (1 + np.tanh(0.5 * z))


class ToxicityModel(NamedTuple):
    """Weights of the few features that mark toxic texts; ``features`` ascends. Holds nothing but arrays and numbers."""

    bits: int
    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_nnpu(positive: tuple[np.ndarray, np.ndarray, int], unlabelled: tuple[np.ndarray, np.ndarray, int], features: int, prior: float, epochs: int = 150, rate: float = 0.03, decay: float = 2e-4) -> tuple[np.ndarray, float]:
    """Minimise prior * R+(positive) + max(0, R-(unlabelled) - prior * R-(positive)) with Adam.

    Both samples come as feature places below ``features``, the text of each,
    and the number of texts. The losses are logistic. If the corrected term is
    negative, its gradient is reversed for that step. Returns weights and bias.
    """
    (pf, pr, texts_p), (uf, ur, texts_u) = positive, unlabelled
    w, b = np.zeros(features), -3.0
    m = v = np.zeros(features + 1)
    for step in range(1, epochs + 1):
        zp = np.bincount(pr, w[pf], minlength=texts_p) + b
        zu = np.bincount(ur, w[uf], minlength=texts_u) + b
        grad = np.append(decay * w, 0.0) + nnpu_gradient((pf, pr, zp), (uf, ur, zu), features, prior)
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        move = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return w, float(b)


def nnpu_gradient(positive: tuple, unlabelled: tuple, features: int, prior: float) -> np.ndarray:
    """Gradient of the corrected risk by weights and bias; samples are (feature places, their texts, scores before the sigmoid)."""
    (pf, pr, zp), (uf, ur, zu) = positive, unlabelled
    n_p, n_u = max(len(zp), 1), max(len(zu), 1)
    corrected = np.logaddexp(0, zu).sum() / n_u - prior * np.logaddexp(0, zp).sum() / n_p
    sign = 1.0 if corrected >= 0 else -1.0
    gp = prior * (_sigmoid(zp) - 1) * (sign > 0) / n_p - sign * prior * _sigmoid(zp) / n_p
    gu = sign * _sigmoid(zu) / n_u
    return np.append(np.bincount(pf, gp[pr], minlength=features) + np.bincount(uf, gu[ur], minlength=features), gp.sum() + gu.sum())


def text_features(docs: DataFrame, bits: int) -> DataFrame:
    """``toxic`` and the feature numbers of each text."""

    def run(batches):
        features = Features(bits)
        for batch in batches:
            for part in slices(batch, "text"):
                found = pa.array([features(t) for t in part.column("text").to_pylist()], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("toxic"), found], ["toxic", "features"])

    return docs.select("toxic", "text").mapInArrow(run, "toxic boolean, features array<int>")


def train_toxicity(docs: DataFrame, toxic_ids: DataFrame, prior: float, max_positive: int = 4000, max_unlabelled: int = 12000, bits: int = 20, seed: int = 3) -> ToxicityModel:
    """Fit on about ``max_positive`` confirmed texts and ``max_unlabelled`` others at most.

    ``docs`` has doc_id and text, ``toxic_ids`` the ids confirmed as toxic.
    ``prior`` is the share of toxic texts among the unlabelled ones. The samples
    are drawn by a hash of the id. Tasks turn their texts into features; what
    reaches the driver is which sampled text has which of the features that get
    a weight: those in several confirmed texts, and clearly more often there
    than elsewhere. Without any confirmed text, every text gets the same low score.
    """
    def drawn(rows: DataFrame, most: int, seed: int) -> DataFrame:
        return rows.where(unit_hash(F.col("doc_id"), seed=seed) < most / max(rows.count(), most))

    # The ids are drawn before their texts are sought, so no text is shuffled and the broadcast is bounded.
    confirmed = docs.join(F.broadcast(drawn(toxic_ids.select("doc_id"), max_positive, seed)), "doc_id", "left_semi")
    samples = [rows.select(F.lit(toxic).alias("toxic"), "text") for rows, toxic in ((confirmed, True), (drawn(docs, max_unlabelled, seed + 1), False))]
    texts = stored(text_features(samples[0].unionByName(samples[1]), bits).withColumn("number", F.monotonically_increasing_id()), "toxicity-sample")
    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n_p, n_u = (max(sizes.get(toxic, 0), 1) for toxic in (True, False))
    pairs = texts.select("toxic", "number", F.explode("features").alias("feature"))
    in_p, in_u = F.count_if("toxic"), F.count_if(~F.col("toxic"))
    used = pairs.groupBy("feature").agg(in_p.alias("p"), in_u.alias("u")).where((F.col("p") >= MIN_TEXTS) & ((F.col("p") + 0.5) / n_p > MIN_LIFT * (F.col("u") + 0.5) / n_u))
    used = stored(used.select("feature"), "toxicity-features")
    found = pairs.join(used, "feature").toPandas().sort_values(["number", "feature"])
    features = np.sort(used.toPandas()["feature"].to_numpy(np.int64))
    sides = []
    for toxic in (True, False):
        own = found[found["toxic"] == toxic]
        # Texts without any such feature count too; they only have no entry.
        sides.append((np.searchsorted(features, own["feature"]), np.unique(own["number"], return_inverse=True)[1], sizes.get(toxic, 0)))
    weights, bias = fit_nnpu(*sides, len(features), prior)
    return ToxicityModel(bits, features, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Append ``score`` (0 to 1) from the whole text.

    NULL and empty texts score low; a column called score is replaced; an empty
    table gives an empty result.
    """
    # Plain values, so that workers need not have this package.
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    kept = docs.drop("score")
    names = [*kept.columns, "score"]

    def run(batches):
        bits, used, used_weights, bias = shared.value
        features, weights = Features(bits), np.zeros(1 << bits, np.float32)
        weights[used] = used_weights
        for batch in batches:
            for part in slices(batch, "text"):
                scores = [_sigmoid(weights[features(t)].sum(dtype=np.float64) + bias) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], names)

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType())]))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of the held-out quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out & F.col("toxic").isNotNull())
    toxic, labelled = labels.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    model = train_toxicity(docs.where(~held_out), labels.where("toxic = 1").select("doc_id"), toxic / max(labelled, 1))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
