"""Operators over the tables of a folder: their columns, folds and digests; models against plain versions."""

import math
import random
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import queries
from cardwatch.llm.clustering import cluster_vectors
from cardwatch.llm.language import LEAST_SHARE, identify_languages, learn_languages
from cardwatch.llm.toxicity import FEATURE_BITS, learn_toxicity, score_toxicity
from cardwatch.llm.word_hashes import mix

STOCKS = {"aa": "abelin tomar veskol dirana öltüm", "bb": "zwork quipf xarth jovvek mnurg", "cc": "sela lisou eposi ranoe tuvia"}


def _documents():
    """Made-up texts in made-up languages; toxic ones hold a word of their own, some hold a made-up secret."""
    pick, rows = random.Random(4), []
    for i in range(240):
        lang = "abc"[i % 3] * 2
        text = " ".join(pick.choice(STOCKS[lang].split()) + pick.choice(["", "a", "en"]) for _ in range(pick.randrange(12, 90)))
        text += " grimzot!" * (i % 4 == 1) + "\npassword = Zz0123456789" * (i % 7 == 0)
        rows.append((i, text, None if i % 11 == 0 else lang, [None, "web", "books"][i % 3]))
    return rows + [(240, None, "aa", "web"), (241, "", None, None), (242, "12 + 34", "bb", "web"), (243, "ǅabelin ΑΣ", "aa", "web")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path, pick = str(tmp_path_factory.mktemp("corpus")), np.random.default_rng(5)
    rows = _documents()
    passage = rows[5][1].split()[:10]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string"),
        "labels": ([(i, int(i % 9 != 0), int(i % 4 == 1)) for i in range(200)], "doc_id long, quality int, toxic int"),
        "benchmark": ([("q2", " ".join(passage)), ("q10", " ".join(passage)), ("q3", "never said anywhere")], "item_id string, text string"),
        "embeddings": ([(i, v.tolist()) for i, v in enumerate(pick.normal(size=(300, 64)))] + [(300, None)], "vec_id long, embedding array<double>"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def _crc(number):
    return zlib.crc32(str(number).encode())


def test_held_out_folds(spark, folder):
    languages = queries.document_languages(spark, folder)
    assert languages.columns == ["doc_id", "held_out", "lang_pred", "score"]
    found = {r.doc_id: r for r in languages.collect()}
    assert len(found) == 244 and all(r.held_out == (_crc(i) % 5 == 0) and 0 <= r.score <= 1 for i, r in found.items())
    assert all(found[i].lang_pred == "abc"[i % 3] * 2 for i in range(240)) and found[240].lang_pred == found[242].lang_pred == "und"

    toxic = queries.document_toxicity(spark, folder)
    assert toxic.columns == ["doc_id", "held_out", "score", "predicted"]
    found = {r.doc_id: r for r in toxic.collect()}
    assert len(found) == 244 and all(r.held_out == (_crc(i) % 3 == 1) and r.predicted == (r.score >= 0.7) for i, r in found.items())
    assert all(found[i].predicted == (i % 4 == 1) for i in range(240))


def test_digests_and_places(spark, folder):
    texts = {r[0]: r[1] for r in _documents()}
    for r in queries.document_secrets(spark, folder).collect():
        start = (texts[r.doc_id] or "").find("password")
        spans = "" if start < 0 else f"assign:{start}:{start + len('password = Zz0123456789')}"
        assert (r.n_assign, r.n_access, r.n_hex, r.spans, r.base_sha256) == (start >= 0, 0, 0, spans, sha256(spans.encode()).hexdigest())

    overlap = {r.doc_id: r for r in queries.benchmark_overlap(spark, folder).collect()}
    hit = overlap[5]
    assert (hit.n_hit, hit.n_items, hit.contaminated, hit.items_sha256) == (10, 2, True, sha256(b"q10,q2").hexdigest())
    assert all(r.items_sha256 == sha256(b"").hexdigest() and not r.contaminated for i, r in overlap.items() if i != 5)

    shards = queries.document_shards(spark, folder).collect()
    assert all(r.size == len((texts[r.doc_id] or "").encode()) + 1 and r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode())
               for r in shards if texts[r.doc_id] is not None)
    for shard in range(8):
        slots = sorted(r.slot for r in shards if r.shard == shard)
        assert slots == list(range(len(slots))) and slots


def test_vectors_of_a_folder(spark, folder):
    nearest = queries.nearest_vectors(spark, folder)
    assert nearest.columns == ["query_id", "rank", "vec_id", "score"]
    assert {(r.query_id, r["rank"]) for r in nearest.collect()} == {(q, k) for q in range(0, 300, 50) for k in range(1, 6)}
    centroids = {r.cluster: r.centroid for r in cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")).clusters.collect()}
    found = queries.vector_clusters(spark, folder).collect()
    assert len(found) == 300 and len({r.inertia for r in found}) == 1 and found[0].inertia == sum(r.distance for r in found)
    assert all(r.centroid_sha256 == sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest() for r in found)
    whitened = queries.whitened_vectors(spark, folder)
    assert whitened.count() == 300 * 16 and whitened.agg(F.max("identity_error")).first()[0] < 1e-4


def test_rules_and_mix_of_a_folder(spark, folder):
    texts = {r[0]: r[1] or "" for r in _documents()}
    for r in queries.document_quality(spark, folder).collect():
        words = texts[r.doc_id].split()
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.base_failed == (len(words) < 50 or 100 * r.n_repeat_words > 50 * len(words)) and not (r.kept and r.base_failed)
    mix_rows = queries.source_mix(spark, folder).collect()
    total = sum(len(t.split()) for t in texts.values())
    assert all(r.taken <= 2 * r.size for r in mix_rows) and abs(sum(r.taken for r in mix_rows) - 1.5 * total) < 300
    groups = queries.document_near_duplicates(spark, folder)
    assert groups.columns == ["doc_id", "n_shingles", "component_id", "kept"] and groups.where("kept <> (doc_id = component_id)").count() == 0


def _triples(text):
    padded = "".join(c if c.isalpha() else " " for c in f" {(text or '').lower()} ")
    return [padded[i - 1:i + 2] for i in range(1, len(padded) - 1) if padded[i] != " "]


def test_languages_equal_plain_sets_of_triples(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    learnt = {}
    for lang in STOCKS:
        counts = Counter(t for _, text, own, _ in _documents() if own == lang for t in _triples(text))
        frequent = {t for t, n in counts.items() if n >= LEAST_SHARE * counts.total()}
        learnt[lang] = frequent, sum(counts[t] for t in frequent) / counts.total()
    texts = {r[0]: r[1] for r in _documents()}
    for r in identify_languages(docs, learn_languages(docs)).collect():
        hits = {lang: sum(t in known for t in _triples(texts[r.doc_id])) / covered for lang, (known, covered) in learnt.items()}
        best = max(hits, key=hits.get)
        if hits[best]:
            assert r.lang_pred == best and r.score == pytest.approx(hits[best] / sum(hits.values()), abs=1e-3)
        else:
            assert (r.lang_pred, r.score) == ("und", 0.0)


def test_repeated_and_missing_ids_teach_their_own_language(spark):
    # rows made up for the test: one id for every row, and none at all
    for number in (7, None):
        rows = [(number, text, lang) for _, text, lang, _ in _documents()[:240]]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        filters = learn_languages(docs)
        assert filters.languages == ["aa", "bb", "cc"]
        found = identify_languages(spark.createDataFrame([(i, text) for i, text, _, _ in _documents()[:240]], "doc_id long, text string"), filters)
        assert all(r.lang_pred == "abc"[r.doc_id % 3] * 2 for r in found.collect())


def test_toxicity_adds_up_the_weights_of_distinct_ngrams(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    texts = {r[0]: r[1] for r in _documents()}
    for r in score_toxicity(docs, model).collect():
        data = (texts[r.doc_id] or "").encode().lower()
        grams = {bytes([n]) + data[i:i + n] for n in (3, 4, 5) for i in range(len(data) - n + 1)}
        slots = {int(mix(np.array([int.from_bytes(g, "big")], dtype=np.uint64))[0]) >> (64 - FEATURE_BITS) for g in grams}
        odds = model.constant + sum(float(model.weights[s]) for s in slots)
        assert r.score == pytest.approx(1 / (1 + math.exp(-odds)), abs=1e-6)
