"""The operators of this package over the tables of a data folder.

Each function takes a session and the folder and returns one row per item with
identifiers, counts and digests, which are easy to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cardwatch.llm.chat import chat_digest, format_chats
from cardwatch.llm.clustering import cluster_vectors
from cardwatch.llm.decontamination import find_benchmark_text
from cardwatch.llm.language import identify_languages, learn_languages
from cardwatch.llm.licenses import find_licenses
from cardwatch.llm.mixing import mix_sources
from cardwatch.llm.near_duplicates import near_duplicates
from cardwatch.llm.neighbours import nearest_neighbours
from cardwatch.llm.quality import THRESHOLD as LEAST_QUALITY, fails_rules, learn_quality, score_quality
from cardwatch.llm.secrets import find_secrets
from cardwatch.llm.sharding import shard_documents
from cardwatch.llm.toxicity import THRESHOLD, learn_toxicity, score_toxicity
from cardwatch.llm.whitening import whiten
from cardwatch.operators.joins import small_side


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(id_column: str, folds: int) -> Column:
    """A fixed fold of each id, so that held-out rows stay held out in every run."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from training."""
    docs = _table(spark, data_dir, "documents")
    filters = learn_languages(docs.where(_fold("doc_id", 5) != 0))
    return identify_languages(docs, filters).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Conversations formatted for training, and what a reader gets back from the result."""
    return chat_digest(format_chats(conversations))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every vector whose id is divisible by 50."""
    found = nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", "vec_id", "score")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document for a mix of one and a half times the corpus.

    Within a source, the odds of a document grow with the square root of its length,
    as longer texts hold more connected thought.
    """
    docs = _table(spark, data_dir, "documents")
    mix = mix_sources(docs.withColumn("worth", F.sqrt(1.0 + F.length("text"))), weight_col="worth")
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a third of the labels is held out from training."""
    docs = _table(spark, data_dir, "documents")
    model = learn_toxicity(docs, _table(spark, data_dir, "labels").where(_fold("doc_id", 3) != 1))
    return score_toxicity(docs, model).select(
        "doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that documents state."""
    return find_licenses(_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in each document."""
    found = find_secrets(_table(spark, data_dir, "documents"))
    places = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(places, 256).alias("base_sha256"), places.alias("spans"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards with nearly equal bytes; equal texts stay together."""
    placed = shard_documents(_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items."""
    found = find_benchmark_text(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen leading whitened components of every vector."""
    return whiten(_table(spark, data_dir, "embeddings"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector of 64 components, with a digest of its centroid."""
    found = cluster_vectors(_table(spark, data_dir, "embeddings"))
    clusters = found.clusters.select("cluster", "cluster_inertia", "inertia",
                                     F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return (found.assigned.join(F.broadcast(clusters), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document's text, and whether it is worth keeping.

    Documents labelled as good are the trusted texts.
    """
    docs = _table(spark, data_dir, "documents")
    good = _table(spark, data_dir, "labels").where(F.col("quality") == 1).select("doc_id")
    ratios = learn_quality(docs.join(small_side(good), "doc_id", "left_semi"), docs)
    return (score_quality(docs, ratios).withColumn("base_failed", fails_rules())
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.col("score") >= LEAST_QUALITY)).alias("kept"), "score"))
