"""Quality of documents: how much their text looks like trusted text, and plain rules.

Every run of four bytes falls into one of many hashed buckets. Two multinomials over
the buckets, one of trusted texts and one of the whole corpus, give each bucket a
log-likelihood ratio; a text's score is the mean ratio of its runs. A fixed threshold
decides, besides rules on length and repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from cardwatch.llm.word_hashes import PIECE_BYTES, mix, text_pieces, word_hashes

#: Bytes in a run, and bits of a bucket's number.
RUN, BITS = 4, 20
#: A text whose mean ratio is lower looks more like what the corpus holds besides trusted text.
THRESHOLD = -0.2
#: Texts with fewer words fail, and so do those where more than this percentage of the words lies in repeated windows.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Words in a window that counts as repeated if the text holds it twice.
WINDOW = 3
#: Ratios are whole multiples of this, so that sums don't depend on the order of their parts.
STEP = 2.0 ** -24

METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", dtype=np.uint8))
#: Every byte but those that continue a character.
_STARTS = (np.arange(256) & 0xC0) != 0x80


def _runs(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Buckets of the runs that start in each part of ``data``: the part's start, the buckets, and
    whether the run lies within one text."""
    for start in range(0, max(len(data) - RUN + 1, 0), PIECE_BYTES):
        part = data[start:start + PIECE_BYTES + RUN - 1]
        joined = np.zeros(len(part) - RUN + 1, dtype=np.uint64)
        for i in range(RUN):
            joined |= part[i:i + len(joined)].astype(np.uint64) << np.uint64(8 * i)
        within = np.ones(len(joined), dtype=bool)
        crossing = (offsets[1:-1, None] - np.arange(1, RUN)).ravel() - start
        within[crossing[(crossing >= 0) & (crossing < len(within))]] = False
        yield start, (mix(joined) >> np.uint64(64 - BITS)).astype(np.int64), within


def _bucket_counts(texts: DataFrame) -> np.ndarray:
    """Runs per bucket over all texts (a single column)."""
    def count(batches):
        total = np.zeros(1 << BITS, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in text_pieces(batch.column(0)):
                for _, buckets, within in _runs(data, offsets):
                    total += np.bincount(buckets[within], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counted = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(1 << BITS)
    total[counted["bucket"].to_numpy(np.int64)] = counted["n"]
    return total


def learn_quality(trusted: DataFrame, corpus: DataFrame, text_col: str = "text") -> np.ndarray:
    """The log-likelihood ratio of each bucket between trusted texts and the corpus, in whole ``STEP``.

    All texts of both tables count. Without any text in one of them, all ratios are 0.
    """
    target, raw = _bucket_counts(trusted.select(text_col)), _bucket_counts(corpus.select(text_col))
    if not target.any() or not raw.any():
        return np.zeros(1 << BITS, dtype=np.int64)
    # one more run in each bucket of the target, and as much in proportion for the corpus: unseen runs have ratio 0
    more = raw.sum() / target.sum()
    ratio = np.log((target + 1) / (target + 1).sum()) - np.log((raw + more) / (raw + more).sum())
    return np.round(ratio / STEP).astype(np.int64)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of whole ``values`` between neighbouring offsets."""
    running = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=running[1:])
    return np.diff(running[offsets])


def _likeness(ratios: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(offsets) - 1, dtype=np.int64)
    for start, buckets, within in _runs(data, offsets):
        total += _sums(np.where(within, ratios[buckets], 0), np.clip(offsets - start, 0, len(buckets)))
    return total * STEP / np.maximum(np.diff(offsets) - RUN + 1, 1)


def _repeated_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and how many of them lie in windows that it holds twice or more."""
    words, bounds = word_hashes(data, offsets, fold_case=False)
    counts = np.diff(bounds)
    size = max(len(words) - WINDOW + 1, 0)
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    window = np.zeros(size, dtype=np.uint64)
    for i in range(WINDOW):
        window = mix(window + words[i:i + size])
    window = mix(window ^ mix(owner[:size] + np.uint64(1)))
    inside = np.flatnonzero(owner[:size] == owner[WINDOW - 1:])
    order = inside[np.argsort(window[inside])]
    same = window[order[1:]] == window[order[:-1]]
    covered = np.zeros(len(words), dtype=np.int64)
    for i in range(WINDOW):
        covered[order[1:][same] + i] = 1
        covered[order[:-1][same] + i] = 1
    return counts, _sums(covered, bounds)


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def score_quality(docs: DataFrame, ratios: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every whole text.

    Returns ``id_col``; ``n_words`` (words are runs of anything but ASCII white space);
    ``word_chars``, their code points; ``n_symbols``, the characters ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that repeat an earlier one; ``n_repeat_words``,
    words in three-word windows that the text holds twice or more; and ``score``, the
    mean ratio of :func:`learn_quality`. A null or empty text has 0 everywhere. Rows
    that repeat an id stay apart. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def measure(batches):
        for batch in batches:
            found = [np.zeros((len(METRICS), 0), dtype=np.int64)]
            scores = [np.zeros(0)]
            for _, _, data, offsets in text_pieces(batch.column(1)):
                words, repeated = _repeated_words(data, offsets)
                lines = [_repeated_lines(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
                found.append(np.stack([words, _sums(_STARTS[data] & ~_SPACE[data], offsets), _sums(_SYMBOL[data], offsets), lines, repeated]))
                scores.append(_likeness(shared.value, data, offsets))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, np.concatenate(found, axis=1)), pa.array(np.concatenate(scores))], schema.names)

    schema = T.StructType([docs.schema[id_col], *[T.StructField(m, T.LongType()) for m in METRICS], T.StructField("score", T.DoubleType())])
    return docs.select(id_col, text_col).mapInArrow(measure, schema)


def fails_rules() -> Column:
    """Whether a measured text is too short or repeats itself too much."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
