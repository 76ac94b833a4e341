"""Shards of nearly equal size that keep equal texts together.

Texts fall into a fixed number of groups by hash, so equal texts share a group.
The groups are cut, in order, into contiguous runs, one per shard; the largest
run is as small as it can be. Only the group sizes, a list of fixed length,
reach the driver, which searches the smallest sufficient capacity.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, functions as F

from cardwatch.llm.storage import stored

GROUPS = 1 << 14


def smallest_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where to cut ordered group sizes into at most ``shards`` runs with the least largest sum.

    Returns the first group of every run but the first one.
    """
    ends = list(accumulate(sizes))

    def cuts(capacity: int) -> list[int]:
        found, done = [], 0
        while (stop := bisect_right(ends, done + capacity)) < len(ends):
            found.append(stop)
            done = ends[stop - 1] if stop else 0
        return found

    low = max([0, *sizes, -(-sum(sizes) // shards)])
    high = sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(cuts(middle)) < shards:
            high = middle
        else:
            low = middle + 1
    return cuts(high)


def text_group(text: Column) -> Column:
    """The group of a text; equal texts share it, and null counts as empty."""
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(GROUPS)).cast("int")


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end, so that empty rows count too."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_column(docs: DataFrame, text_col: str = "text", shards: int = 8) -> Column:
    """The shard (from 0) of each row of ``docs``, for use on that table without a shuffle."""
    sized = docs.select(text_group(F.col(text_col)).alias("group"), text_bytes(F.col(text_col)).alias("size"))
    totals = dict(sized.groupBy("group").agg(F.sum("size")).collect())
    return _shard_of(text_group(F.col(text_col)), totals, shards)


def _shard_of(group: Column, totals: dict[int, int], shards: int) -> Column:
    shard = F.lit(0)
    for cut in smallest_cuts([totals.get(g, 0) for g in range(GROUPS)], shards):
        shard = shard + (group >= cut).cast("int")
    return shard


def shard_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 8) -> DataFrame:
    """Each row's shard and its position there.

    Returns ``id_col``, ``size`` (bytes and one), ``text_crc32`` (of no bytes for
    a null text), ``shard`` and ``slot`` (from 0 without gaps in a shard). Shards
    may stay empty if there are fewer different texts. Other columns are ignored.
    """
    text = F.col(text_col)
    sized = stored(docs.select(F.col(id_col).alias("id"), text_group(text).alias("group"), text_bytes(text).alias("size"),
                               F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32")))
    totals = sized.groupBy("group").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    counts = totals.collect()
    shard = _shard_of(F.col("group"), {r["group"]: r["bytes"] for r in counts}, shards)

    # A group may hold a third of all rows (copies of one text), so positions are
    # counted in parts of groups; there are at most GROUPS * 5 / 4 parts.
    limit = max(1000, 4 * sum(r["rows"] for r in counts) // GROUPS)
    parts = F.broadcast(totals.select("group", F.ceil(F.col("rows") / limit).alias("parts")))
    placed = (sized.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), "parts"))
              .withColumn("shard", shard))
    in_order = Window.partitionBy("shard").orderBy("group", "part")
    starts = (placed.groupBy("shard", "group", "part").agg(F.count("*").alias("n"))
              .select("group", "part", (F.sum("n").over(in_order) - F.col("n")).alias("start")))
    own = F.row_number().over(Window.partitionBy("group", "part").orderBy("id", "text_crc32"))
    return (placed.join(F.broadcast(starts), ["group", "part"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("start") + own - 1).alias("slot")))
