"""Quality measures of small made-up texts, compared with a plain reading of their definitions."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import quality, word_hashes

SCHEMA = "doc_id long, text string, n_words long, score string, bucket long"


def sentence(seed, n, words=("the", "river", "ran", "past", "old", "mills", "and", "small", "towns", "every", "spring")):
    pick = random.Random(seed)
    return " ".join(pick.choice(words) for _ in range(n))


def junk(seed, n):
    return sentence(seed, n, ("BUY!!", "NOW!!", "$$$", "click", "###", "FREE!!", "win%%"))


def plain_measures(text):
    text = text or ""
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words = word.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if word.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


TEXTS = [None, "", " \n\t\n ", "One", "a b c", "a b c a b c", "A b c a b c", "x x x x", "x x x", "é ü ß 漢字 \U0001F600", "#1 <b>&|%$*",
         "same line\nsame line\nsame  line\n\n\nsame line", "a\x0bb\x0cc\rd", " lead", "trail ", "no break", sentence(1, 500), junk(2, 60),
         "\n".join([sentence(3, 12)] * 9)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "x", 1) for i, t in enumerate(TEXTS + TEXTS[:3])], SCHEMA)


def test_measures_equal_their_definitions(docs):
    ratios = quality.learn_quality(docs.limit(0), docs)
    assert not ratios.any()
    found = quality.score_quality(docs, ratios).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in found] == [plain_measures(t) for t in TEXTS + TEXTS[:3]]
    assert {r.score for r in found} == {0.0}


def test_long_texts_are_hashed_in_parts(monkeypatch):
    monkeypatch.setattr(word_hashes, "PIECE_BYTES", 7)
    [(_, _, data, offsets)] = word_hashes.text_pieces(pa.array(TEXTS), 1 << 20)
    found = [tuple(map(int, pair)) for pair in zip(*quality._repeated_words(data, offsets))]
    assert found == [(m[0], m[4]) for m in map(plain_measures, TEXTS)]


def test_scores_equal_their_definition(spark, docs):
    trusted = docs.where("doc_id in (3, 9, 16)")
    counts = lambda rows: Counter(b[i:i + 4] for r in rows for b in [(r.text or "").encode()] for i in range(len(b) - 3))
    target, raw = counts(trusted.collect()), counts(docs.collect())
    more, buckets = sum(raw.values()) / sum(target.values()), 1 << quality.BITS
    ratio = lambda run: (np.log((target[run] + 1) / (sum(target.values()) + buckets))
                         - np.log((raw[run] + more) / (sum(raw.values()) + more * buckets)))
    for r in quality.score_quality(docs, quality.learn_quality(trusted, docs)).collect():
        text = ((TEXTS + TEXTS[:3])[r.doc_id] or "").encode()
        runs = [ratio(text[i:i + 4]) for i in range(len(text) - 3)]
        assert r.score == pytest.approx(np.mean(runs) if runs else 0, abs=1e-6)


def test_unseen_junk_is_told_from_unseen_good_text(spark):
    texts = [(i, sentence(i, 80) if i % 4 else junk(i, 80), 1, "x", 1) for i in range(200)]
    docs = spark.createDataFrame(texts, SCHEMA)
    trusted = docs.where("doc_id % 4 <> 0 and doc_id < 100")
    kept = {r.doc_id for r in quality.score_quality(docs, quality.learn_quality(trusted, docs)).where(F.col("score") >= quality.THRESHOLD).collect()}
    assert kept == {i for i in range(200) if i % 4}


def test_rules_on_length_and_repetition(spark):
    texts = [(0, sentence(1, 49)), (1, " ".join(f"w{i}" for i in range(50))), (2, " ".join(["a b c"] * 30)), (3, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = quality.score_quality(docs, np.zeros(1 << quality.BITS, dtype=np.int64)).withColumn("failed", quality.fails_rules())
    assert [r.failed for r in found.orderBy("doc_id").collect()] == [True, False, True, True]
