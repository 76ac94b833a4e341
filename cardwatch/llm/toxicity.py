"""Toxic texts, by a linear classifier over character n-grams.

A text is the set of its n-grams (3 to 5 bytes, A-Z in lower case), hashed. Each
n-gram is scaled by its naive Bayes log-count ratio: how much more often toxic
training texts hold it than others. A logistic regression on the scaled features
sets the weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, functions as F, types as T

from cardwatch.llm.storage import stored
from cardwatch.llm.word_hashes import _LOWER, mix, text_pieces

LENGTHS = (3, 4, 5)
FEATURE_BITS = 20
#: Labelled texts to learn from (those with the lowest hash of their id).
TRAINING_TEXTS = 20_000
#: N-grams the classifier weighs: those that tell the classes apart best.
WEIGHED = 4096
#: An n-gram in fewer training texts than this has no say.
LEAST_TEXTS = 5
THRESHOLD = 0.7


@dataclass
class ToxicityModel:
    """``weights`` by hashed n-gram (0 where it has no say) and the constant of the log-odds."""

    weights: np.ndarray
    constant: float


def _ngrams(data: np.ndarray, offsets: np.ndarray):
    """Hashed n-grams of several texts with the text each belongs to, one length at a time."""
    lower = _LOWER[data].astype(np.uint64)
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.int64), np.diff(offsets))
    for length in LENGTHS:
        count = max(len(data) - length + 1, 0)
        joined = np.full(count, length, dtype=np.uint64)
        for i in range(length):
            joined = joined << np.uint64(8) | lower[i:i + count]
        whole = owner[:count] == owner[length - 1:]
        yield (mix(joined[whole]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), owner[:count][whole]


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> ToxicityModel:
    """Fit on the texts of up to ``TRAINING_TEXTS`` rows of ``labels`` (1 for toxic, 0 for not; null is left out).

    Without texts of both classes, every text scores the toxic share of the labels.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(TRAINING_TEXTS))

    def features(batches):
        for batch in batches:
            for first, stop, data, offsets in text_pieces(batch.column(1)):
                own = np.unique(np.concatenate([owner << FEATURE_BITS | gram for gram, owner in _ngrams(data, offsets)]))
                ends = np.searchsorted(own, np.arange(stop - first + 1) << FEATURE_BITS)
                grams = pa.array((own & ((1 << FEATURE_BITS) - 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, stop - first), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), grams)],
                    ["label", "grams"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    rows = stored(texts.select("label", "text").mapInArrow(features, "label double, grams array<int>"))
    toxic, total = rows.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
    if not 0 < toxic < total:
        share = (toxic + 1) / (total + 2)
        return ToxicityModel(weights, float(np.log(share / (1 - share))))

    # The share of each class's texts that hold an n-gram; the test value of the difference ranks the n-grams.
    held = rows.select("label", F.explode("grams").alias("gram")).groupBy("gram").agg(
        F.sum("label").alias("in_toxic"), F.count("*").alias("in_all"))
    a, b = (F.col("in_toxic") + 1) / (toxic + 2), (F.col("in_all") - F.col("in_toxic") + 1) / (total - toxic + 2)
    spread = F.sqrt(a * (1 - a) / toxic + b * (1 - b) / (total - toxic))
    best = (held.where(F.col("in_all") >= LEAST_TEXTS).select("gram", F.log(a / b).alias("ratio"), F.abs((a - b) / spread).alias("test"))
            .orderBy(F.desc("test"), "gram").limit(WEIGHED).collect())
    if not best:
        return ToxicityModel(weights, float(np.log(toxic / (total - toxic))))

    vocabulary = [str(r["gram"]) for r in best]
    counts = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="names", outputCol="present").setBinary(True)
    scaling = ElementwiseProduct(scalingVec=Vectors.dense([r["ratio"] for r in best]), inputCol="present", outputCol="features")
    table = scaling.transform(counts.transform(rows.select("label", F.col("grams").cast("array<string>").alias("names"))))
    table = table.select("label", "features").persist()
    fitted = LogisticRegression(maxIter=40, regParam=0.002, standardization=False).fit(table)
    table.unpersist()
    for row, weight in zip(best, fitted.coefficients.toArray()):
        weights[row["gram"]] = weight * row["ratio"]
    return ToxicityModel(weights, float(fitted.intercept))


def _scores(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """The likelihood that each text is toxic."""
    weighed, found = model.weights != 0, []
    for first, stop, data, offsets in text_pieces(texts):
        present = []
        for gram, owner in _ngrams(data, offsets):
            counts = weighed[gram]
            present.append(owner[counts] << FEATURE_BITS | gram[counts])
        present = np.unique(np.concatenate(present))
        sums = np.bincount(present >> FEATURE_BITS, weights=model.weights[present & ((1 << FEATURE_BITS) - 1)], minlength=stop - first)
        found.append(1 / (1 + np.exp(-np.clip(sums + model.constant, -500, 500))))
    return np.concatenate(found or [np.zeros(0)])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score``, the likelihood (0 to 1) that each whole text is toxic.

    A null or empty text has no n-grams and gets what the constant gives. Other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(shared.value, batch.column(1)))], [id_col, "score"])

    schema = T.StructType([docs.schema[id_col], T.StructField("score", T.DoubleType())])
    return docs.select(id_col, text_col).mapInArrow(scores, schema)


def without_toxic_text(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold`` under a model learnt from ``labels``.

    Each row is judged by its own text, whatever its id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_toxicity(docs, labels, id_col, text_col))
    place = docs.columns.index(text_col)

    def clean(batches):
        for batch in batches:
            yield batch.filter(pa.array(_scores(shared.value, batch.column(place)) < threshold))

    return docs.mapInArrow(clean, docs.schema)
