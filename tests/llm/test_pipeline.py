"""The corpus pipeline from documents to shards."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_every_stage_takes_effect(spark, scratch):
    # made-up documents: toxic ones hold a word of their own, one holds a benchmark passage, many are copies
    text = lambda *parts: F.concat_ws(" ", *parts)
    words = F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.concat(F.lit("w"), F.pmod(F.xxhash64("doc_id", i), F.lit(500))))
    docs = (spark.range(400).withColumnRenamed("id", "doc_id")
            .withColumn("source", F.when(F.col("doc_id") % 3 > 0, "web").when(F.col("doc_id") % 2 > 0, "books"))
            .withColumn("text", text(F.array_join(words, " "), F.when(F.col("doc_id") % 4 == 0, "zzvile zzvile"))))
    passage = "what is the name of the longest river that crosses four countries"
    extra = spark.createDataFrame([(1000, "web", f"so {passage} then"), (None, "web", None), (1001, None, "")],
                                  "doc_id long, source string, text string")
    copies = docs.where("doc_id = 1").select(F.explode(F.sequence(F.lit(2000), F.lit(2300))).alias("doc_id"), "source", "text")
    docs.unionByName(extra).unionByName(copies).write.parquet(f"{scratch}/documents.parquet")
    docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    result = corpus_pipeline.run(spark, scratch)
    assert result.columns == ["doc_id", "source", "text", "shard"]
    rows = result.collect()
    ids = {r.doc_id for r in rows}
    assert not any("zzvile" in (r.text or "") or passage in (r.text or "") for r in rows)
    assert not ids & set(range(2000, 2301)) and 1000 not in ids
    clean = {i for i in range(400) if i % 4}
    # all clean documents are in the mix but those of a source with a target below its size
    assert {r.doc_id for r in rows if r.source == "books"} == {i for i in clean if i % 3 == 0 and i % 2}
    words_of = lambda found: sum(len((r.text or "").split()) for r in found)
    assert abs(words_of(rows) - 1.5 * 40 * len(clean)) <= 60
    sizes = [sum(len((r.text or "").encode()) + 1 for r in rows if r.shard == s) for s in range(8)]
    assert min(sizes) > 0.7 * max(sizes)
