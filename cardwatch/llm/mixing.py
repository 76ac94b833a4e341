"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. A document's whole copies are
allocated first; the rest of the target is a sample without replacement.
Documents are ranked by their random odds over their odds of inclusion, and the
lowest ranks are taken until the words of the sample reach what is left. A weight
column multiplies a document's odds of inclusion; without one, all documents of a
source have the same odds, and their order is a plain random one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cardwatch.llm.storage import stored
from cardwatch.operators.joins import small_side

#: Ranks are cut into at least so many bins per source, and more for larger tables; only the bin with the cut is sorted.
BINS, BIN_ROWS = 4096, 50_000


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code-point order, null last, take the weights in turn. Targets
    follow the weights and sum up to ``share`` of all words; none exceeds ``most``
    times its source's words, and what it leaves goes to the others by weight.
    """
    everything = Window.partitionBy(F.lit(0))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                       ((nth - 1) % len(weights) + 1).cast("int")))
    # Full sources are those whose limit lies lowest over their weight. At each one, the
    # level is what a unit of weight gets if all before it are full; the first source that
    # this level doesn't fill sets the level of the rest.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    ahead = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    return (weighted.withColumn("limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share))
                                  - F.coalesce(F.sum("limit").over(ahead), F.lit(0.0)))
                        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(ahead), F.lit(0.0))))
            .withColumn("place", F.row_number().over(by_limit))
            .withColumn("open", F.when(F.col("limit") > F.col("weight") * F.col("level"), F.struct("place", "level")))
            .withColumn("open", F.min("open").over(everything))
            .withColumn("target", F.when(F.col("place") >= F.col("open.place"), F.col("weight") * F.col("open.level"))
                        .otherwise(F.col("limit")))
            .select("source", "source_size", "target"))


def _weight(docs: DataFrame, weight_col: str | None) -> Column:
    """What multiplies a document's odds: 1 without a weight, and never quite 0, so that ranks stay apart."""
    given = F.lit(1.0) if weight_col is None else F.coalesce(docs[weight_col].cast("double"), F.lit(1.0))
    return F.greatest(given, F.lit(1e-6))


def _rank(key: Column, weight: Column, seed: int) -> Column:
    """Random odds over inclusion odds, mapped to 0..1 in the same order."""
    draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    chance = F.col("chance")
    return draw * (1 - chance) / (draw * (1 - chance) + (1 - draw) * chance * weight)


def _draw_key(id_col: Column, text: Column) -> Column:
    """What a row's draw depends on: its id and text, or its place in the table if it has no id."""
    return F.xxhash64(id_col, text, F.when(id_col.isNull(), F.monotonically_increasing_id()))


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str, weight_col: str | None) -> DataFrame:
    return stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                              _weight(docs, weight_col).alias("weight"), _draw_key(F.col(id_col), F.col(text_col)).alias("key")))


def mixing_plan(sized: DataFrame, weights: list[float], share: float, most: float, seed: int) -> DataFrame:
    """What each source contributes: whole copies, and the rank up to which one more copy is taken.

    ``sized`` has ``key``, ``source``, ``size`` and ``weight``. Ranks are summed up by bins, and
    only the bin in which a source reaches its target is put in exact order, so a
    source with a third of all rows is never sorted as a whole.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    bins = max(BINS, sized.count() // BIN_ROWS)
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = stored(source_targets(sizes, weights, share, most)
                  .withColumn("copies", F.floor(ratio)).withColumn("chance", ratio - F.col("copies"))
                  .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size")))
    ranked = (sized.join(small_side(plan), sized["source"].eqNullSafe(plan["source"])).drop(sized["source"])
              .withColumn("rank", _rank(F.col("key"), F.col("weight"), seed)).withColumn("bin", F.floor(F.col("rank") * bins)))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    cuts = (ranked.groupBy("source", "rest", "bin").agg(F.sum("size").alias("words"))
            .withColumn("before", running - F.col("words"))
            .where(F.col("before") < F.col("rest"))
            .groupBy("source").agg(F.max(F.struct("bin", "before")).alias("cut")))
    last = small_side(stored(cuts.select(F.col("source").alias("cut_source"), "cut.bin", "cut.before")))
    before = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank", "size")) - F.col("size")
    edge = (ranked.join(last, ranked["source"].eqNullSafe(F.col("cut_source")) & (ranked["bin"] == last["bin"]))
            .withColumn("taken", before + F.col("size") / 2 <= F.col("rest"))
            .groupBy("source").agg(F.min(ranked["bin"]).alias("bin"), F.max(F.when(F.col("taken"), F.col("rank"))).alias("rank")))
    upto = edge.select(F.col("source").alias("edge_source"),
                       F.coalesce("rank", F.col("bin") / bins - F.lit(1e-15)).alias("last_rank"))
    return (plan.join(upto, plan["source"].eqNullSafe(upto["edge_source"]), "left")
            .select("source", "source_size", "target", "copies", "chance", F.coalesce("last_rank", F.lit(-1.0)).alias("last_rank")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2, seed: int = 17,
                weight_col: str | None = None) -> DataFrame:
    """How often the mix takes each document.

    Returns ``id_col``, ``size`` (words), ``source_size``, ``target`` (both of the
    document's source) and ``repeats``. A source's taken words differ from its
    target by about half a document at most. Draws depend on ids and texts, so reruns
    agree, and only rows that repeat both share a draw; rows without an id draw by
    their place in the table. ``weight_col`` makes documents of a
    source more or less likely (null counts as 1). Other columns are ignored.
    """
    sized = _sized(docs, id_col, text_col, source_col, weight_col)
    plan = small_side(stored(mixing_plan(sized, list(weights), share, most, seed)))
    return (sized.join(plan, sized["source"].eqNullSafe(plan["source"]))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", _repeats(F.col("key"), F.col("weight"), seed).alias("repeats")))


def _repeats(key: Column, weight: Column, seed: int) -> Column:
    return F.col("copies") + (_rank(key, weight, seed) <= F.col("last_rank")).cast("long")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2,
                    seed: int = 17, weight_col: str | None = None) -> DataFrame:
    """The rows of ``docs`` as often as :func:`mix_sources` takes them, without a shuffle of their texts."""
    sized = _sized(docs, id_col, text_col, source_col, weight_col)
    plan = stored(mixing_plan(sized, list(weights), share, most, seed))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), docs[source_col].alias("row_source"),
                       _weight(docs, weight_col).alias("row_weight"), _draw_key(docs[id_col], docs[text_col]).alias("row_key"))
    plan = small_side(plan)
    times = F.array_repeat(F.lit(0), _repeats(F.col("row_key"), F.col("row_weight"), seed).cast("int"))
    return (rows.join(plan, F.col("row_source").eqNullSafe(plan["source"]))
            .withColumn("copy", F.explode(times)).select("row.*"))
