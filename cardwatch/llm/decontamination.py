"""Benchmark passages in training documents.

Words are runs of digits, letters and all characters beyond ASCII, with A-Z in
lower case. A benchmark item is the set of its windows of ten words; an item of
fewer words is one window. The hashes of all windows, and of their first and last
words, make two tables that go with the query to every task. A document window is
looked up by its outer words first; one whose hashes are in both tables is spelled
out and compared with the benchmark's windows themselves.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, functions as F

from cardwatch.llm.storage import stored, without_keys
from cardwatch.operators.joins import small_side

WINDOW_WORDS = 10
#: Bytes of the hash table: so many for each benchmark window, up to a limit beyond which more false hits are compared.
SLOTS_PER_WINDOW, MOST_SLOTS = 16, 1 << 24
#: More benchmark windows than this are joined by a shuffle instead of a broadcast.
BROADCAST_WINDOWS = 2_000_000

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SEPARATORS), "")


def _spelled(words: Column, start: Column, length: int | Column) -> Column:
    return F.translate(F.array_join(F.slice(words, start, length), " "), ascii_uppercase, ascii_lowercase)


def _starts(words: Column, length: int) -> Column:
    """First word (from 1) of each window of ``length`` words."""
    return F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1)).otherwise(
        F.array().cast("array<int>"))


def _edges(start: Column, length: int | Column) -> Column:
    """Hash of the first and the last word of a window of column ``lower``; ``start`` counts from 1."""
    return F.xxhash64(F.get("lower", start - 1), F.get("lower", start + length - 2))


def benchmark_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The distinct windows of each item: ``item_id``, ``length``, ``window``, and the hashes of its outer
    words (``edges``) and of all its words (``hash``).

    Items without words have no window; a null id is an id like any other.
    """
    words, n = F.col("words"), F.least(F.size("words"), F.lit(WINDOW_WORDS))
    return (items.select(F.col(id_col).alias("item_id"), _words(F.col(text_col)).alias("words"))
            .where(F.size("words") > 0).withColumn("length", n)
            .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
            .select("item_id", "length", _spelled(words, F.col("start"), F.col("length")).alias("window"),
                    F.transform(F.slice(words, F.col("start"), F.col("length")), F.lower).alias("lower"))
            .select("item_id", "length", "window", _edges(F.lit(1), F.col("length")).alias("edges"),
                    F.xxhash64("lower").alias("hash"))
            .distinct())


def find_benchmark_text(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Which words of each document lie in a window of a benchmark item.

    Returns per document: ``id_col``, ``n_words``, ``n_hit`` (words inside any
    occurrence), ``hits`` (sorted distinct start and end words, from 0, end
    exclusive) and ``items`` (sorted distinct ids of the items found, as text).
    Null and empty texts have no words. Rows that share an id are reported as one,
    with the most words of any; each row without an id is reported on its own. Other
    columns are ignored.
    """
    windows = stored(benchmark_windows(items, item_id_col, item_text_col))
    edges, hashes = _hash_table(windows, "edges"), _hash_table(windows, "hash")
    lengths = sorted(row["length"] for row in windows.select("length").distinct().collect())

    def matching(length: int) -> Column:
        known = lambda i: (_in_table(edges, _edges(i, length))
                           & _in_table(hashes, F.xxhash64(F.slice("lower", i, length))))
        return F.transform(F.filter(_starts(F.col("lower"), length), known), lambda i: F.struct(
            (i - 1).alias("start"), (i - 1 + length).alias("end"), _spelled(F.col("words"), i, length).alias("window")))

    spelled = [matching(length) for length in lengths]
    found = F.concat(*spelled) if spelled else F.lit(None).cast("array<struct<start:int,end:int,window:string>>")
    # stored, so that the numbers of rows without an id stay the same when a task is repeated
    scanned = (stored(docs.select(F.col(id_col).alias("id"), _words(F.col(text_col)).alias("words"))
                      .withColumn("lower", F.transform("words", F.lower))
                      .select("id", F.size("words").alias("n_words"), found.alias("found"))
                      .withColumn("nameless", F.when(F.col("id").isNull(), F.monotonically_increasing_id())))
               .select("id", "nameless", "n_words", F.explode_outer("found").alias("found"))
               .select("id", "nameless", "n_words", "found.*"))
    passages = small_side(windows.groupBy("window").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")),
                          BROADCAST_WINDOWS)
    hit = F.when(F.col("items").isNotNull(), F.struct("start", "end"))
    per_document = (scanned.join(passages, "window", "left").groupBy("id", "nameless")
                    .agg(F.max("n_words").cast("long").alias("n_words"), F.sort_array(F.collect_set(hit)).alias("hits"),
                         F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    return per_document.select(F.col("id").alias(id_col), "n_words", _covered(F.col("hits")).alias("n_hit"), "hits", "items")


def _hash_table(windows: DataFrame, column: str) -> bytearray:
    """A byte for each slot, set where a hash in ``column`` falls."""
    slots = 1 << (max(1024, min(MOST_SLOTS, SLOTS_PER_WINDOW * windows.count())) - 1).bit_length()
    table = bytearray(slots)
    for row in windows.select(F.col(column).bitwiseAND(F.lit(slots - 1)).alias("slot")).distinct().toLocalIterator():
        table[row["slot"]] = 1
    return table


def _in_table(table: bytearray, key: Column) -> Column:
    slot = key.bitwiseAND(F.lit(len(table) - 1)).cast("int") + 1
    return F.substring(F.lit(table), slot, F.lit(1)) == F.lit(b"\x01")


def _covered(hits: Column) -> Column:
    """Words covered by sorted, possibly overlapping hits."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))
    step = lambda done, h: F.struct(
        (done["words"] + F.greatest(F.lit(0), h["end"] - F.greatest(h["start"], done["end"]))).alias("words"),
        F.greatest(done["end"], h["end"]).alias("end"))
    return F.aggregate(hits, start, step, lambda done: done["words"])


def without_benchmark_text(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without any passage of a benchmark item.

    Each row is judged by its own text, which its digest stands for, whatever its id.
    """
    digest = lambda: F.sha2(F.col(text_col), 256)
    found = find_benchmark_text(docs.select(digest().alias("digest"), F.col(text_col).alias("text")), items, "digest")
    return without_keys(docs, digest(), found.where("n_hit > 0").select("digest"))
