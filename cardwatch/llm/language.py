"""The language of a text, from filters of each language's character triples.

The triples that make up a noticeable share of a language's training text go
into a Bloom filter. The filters of all languages are sliced by bit: one slot
holds a bit for every language, so a lookup returns the set of all languages that
may contain a triple. For each text, the hits per language are counted, corrected
for the filter's false positives and for how much of the language its filter
covers. The language with the most hits wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from cardwatch.llm.word_hashes import mix, text_pieces
from cardwatch.operators.joins import small_side

UNKNOWN = "und"
#: Training texts per language (those with the lowest hash).
TRAINING_TEXTS = 2000
#: A triple is stored if it makes up at least this share of a language's triples, so a filter holds 3,333 at most and a
#: few texts with a wrong label don't add another language's triples.
LEAST_SHARE = 3e-4
SLOTS = 1 << 19
HASHES = 3


@dataclass
class LanguageFilters:
    """``slots[i, w]``: bits of languages 64w to 64w+63; per language: false-positive rate and share covered."""

    languages: list[str]
    slots: np.ndarray
    false_hits: np.ndarray
    covered: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def _triples(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the triples around each letter, and the text each belongs to.

    Case is ignored, and whatever isn't a letter counts as a space.
    """
    texts = [data[a:b].tobytes().decode().lower() for a, b in zip(offsets[:-1], offsets[1:])]
    codes = np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[codes]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    codes = np.where(letter, codes, 32).astype(np.uint64)
    middle = np.flatnonzero(letter)
    joined = codes[middle - 1] << np.uint64(42) | codes[middle] << np.uint64(21) | codes[middle + 1]
    return mix(joined), owner[middle - 1]


def _slot(hashes: np.ndarray, nth: int) -> np.ndarray:
    return (hashes >> np.uint64(20 * nth) & np.uint64(SLOTS - 1)).astype(np.int64)


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageFilters:
    """Fit filters on up to ``TRAINING_TEXTS`` rows for each non-null value of ``lang_col``.

    Each row teaches its own language with its own text, whether its id is null or
    repeated. Null and empty texts teach nothing.
    """
    known = docs.where(F.col(lang_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    # few of a frequent language's rows have a hash low enough to be among the chosen; only those are ranked
    upto = known.groupBy("lang").agg((F.lit(4.0 * TRAINING_TEXTS) / F.count("*")).alias("upto"))
    place = (F.shiftrightunsigned(F.xxhash64("id", "text"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    low = known.withColumn("place", place).join(small_side(upto), "lang").where(F.col("place") < F.col("upto"))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    texts = low.withColumn("nth", nth).where(F.col("nth") <= TRAINING_TEXTS).select("lang", "text").repartition("text")

    def counts(batches):
        for batch in batches:
            langs = batch.column(0)
            for first, stop, data, offsets in text_pieces(batch.column(1)):
                hashes, owner = _triples(data, offsets)
                names, code = np.unique(np.array(langs.slice(first, stop - first).to_pylist(), dtype=object).astype(str), return_inverse=True)
                for i, name in enumerate(names):
                    triple, n = np.unique(hashes[code[owner] == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(triple), pa.string()), pa.array(triple.view(np.int64)), pa.array(n)],
                        ["lang", "triple", "n"])

    counted = texts.mapInArrow(counts, "lang string, triple long, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    frequent = counted.withColumn("share", share).where(F.col("share") >= LEAST_SHARE).toPandas()

    languages = sorted(frequent["lang"].unique())
    slots = np.zeros((SLOTS, -(-max(len(languages), 1) // 64)), dtype=np.uint64)
    false_hits, covered = np.zeros(len(languages)), np.ones(len(languages))
    for i, name in enumerate(languages):
        own = frequent[frequent["lang"] == name]
        hashes = own["triple"].to_numpy(np.int64).view(np.uint64)
        taken = np.unique(np.concatenate([_slot(hashes, nth) for nth in range(HASHES)]))
        slots[taken, i // 64] |= np.uint64(1) << np.uint64(i % 64)
        false_hits[i] = (len(taken) / SLOTS) ** HASHES
        covered[i] = own["share"].sum()
    return LanguageFilters(languages, slots, false_hits, covered)


def identify_languages(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns ``id_col``, ``lang_pred`` and ``score`` (the winner's part of all
    languages' hits). Null texts and texts without a letter are ``und`` with score
    0, as are all texts if no language was learnt; ties go to the first name in
    order. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(batches):
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            best, score = [], []
            for first, stop, data, offsets in text_pieces(batch.column(1)):
                hashes, owner = _triples(data, offsets)
                found = model.slots[_slot(hashes, 0)]
                for nth in range(1, HASHES):
                    found = found & model.slots[_slot(hashes, nth)]
                total = np.bincount(owner, minlength=stop - first).astype(float)
                hits = np.zeros((stop - first, len(names)))
                for i in range(len(model.languages)):
                    bit = found[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)
                    seen = np.bincount(owner, weights=bit.astype(float), minlength=stop - first)
                    hits[:, i] = np.maximum(seen - total * model.false_hits[i], 0) / (1 - model.false_hits[i]) / model.covered[i]
                hits[total == 0] = 0
                hits[:, -1] = np.where((total == 0) | (len(names) == 1), 1.0, 0.0)
                winner = hits.argmax(axis=1)
                share = hits.max(axis=1) / np.maximum(hits.sum(axis=1), 1e-300)
                best.extend(names[winner])
                score.append(np.where(winner == len(names) - 1, 0.0, share))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(best, pa.string()), pa.array(np.concatenate(score or [np.zeros(0)]))],
                [id_col, "lang_pred", "score"])

    schema = T.StructType([docs.schema[id_col], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.select(id_col, text_col).mapInArrow(predict, schema)
