"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its distinct word shingles. Its sketch has 256
registers: shingle hashes fall into buckets, and each bucket keeps the smallest
value in compressed form, the count of its leading zeros and its next ten bits.
Buckets that stay empty are filled from further hash rounds, so two registers
agree with the probability of the sets' Jaccard similarity for sets of any size.

Sketches are cut into bands of six registers. Documents that share a band are
candidates; at a similarity of 0.8 two documents share none of the 42 bands with
a probability of 3 in a million. Candidates are compared by their registers
first (corrected for compressed values that agree by chance), then by their full
shingle sets.

A group of thousands of copies is not compared pair by pair. Documents with the
same set are one node. In each band, nodes are compared with the smallest one
only; what this links is one component. Pairs still in different components are
then compared in blocks of bounded size, which write out nothing but links.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from cardwatch.llm.storage import stored, without_keys
from cardwatch.llm.word_hashes import mix, shingle_sets
from cardwatch.operators.components import connected_components

REGISTERS = 256
BAND_WIDTH = 6
MANTISSA_BITS = 10
#: How far below the wanted similarity an estimate may lie and still be verified (over four standard errors).
ESTIMATE_MARGIN = 0.12
#: Nodes of one band that a task compares with one another.
BLOCK_ROWS = 256

_BUCKET_SHIFT = np.uint64(64 - 8)
_VALUE_BITS = np.uint64(40)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    similarity_percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have at least the given Jaccard similarity.

    Returns per document: ``id_col``, ``n_shingles`` (set size), ``component_id``
    (the smallest id reachable over links, its own included) and ``kept`` (true
    for that smallest one). A text without words (empty or null) is in a group of
    its own. A row with a null id keeps a null ``component_id`` and is kept. Rows
    that share an id share a group. Other columns of ``docs`` are ignored.
    """
    sketches = stored(_sketches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), shingle_words))
    usable = sketches.where("id IS NOT NULL AND n_shingles > 0")
    first = Window.partitionBy("set_key").orderBy("id")
    nodes = stored(usable.withColumn("nth", F.row_number().over(first)).where("nth = 1")
                   .select("id", "n_shingles", "registers"))
    members = stored(_band_members(nodes))
    texts = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                   .join(members.select("id").distinct(), "id", "left_semi"))
    pairs = members.where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(_verified(_estimated(pairs, nodes, similarity_percent / 100 - ESTIMATE_MARGIN),
                             texts, shingle_words, similarity_percent))
    components = stored(connected_components(links))
    more = stored(_links_across(members, components, texts, shingle_words, similarity_percent))
    if not more.isEmpty():
        components = connected_components(links.unionByName(more))

    smallest = usable.groupBy("set_key").agg(F.min("id").alias("node"))
    grouped = (smallest.join(components, "node", "left")
               .select("set_key", F.coalesce("component", "node").alias("component_id")))
    found = (sketches.select("id", "n_shingles", "set_key").join(grouped, "set_key", "left")
             .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))))
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id",
                        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: the one with the smallest id.

    Rows without an id, and rows that share one, are compared like any others.
    """
    # stored, so that a row has the same number in every pass over the texts
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = stored(near_duplicates(numbered, "_row", text_col).select("_row", "component_id")
                    .join(numbered.select("_row", F.col(id_col).alias("id")), "_row"))
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "_row")).alias("first")).select("first._row")
    return without_keys(numbered, numbered["_row"], groups.join(first, "_row", "left_anti").select("_row")).drop("_row")


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The compressed registers (16 bits each) of a non-empty set of 64-bit hashes."""
    registers = np.zeros(REGISTERS, dtype=np.uint16)
    filled = np.zeros(REGISTERS, dtype=bool)
    done = 0
    while not filled.all():
        rounds = max(1, 8 * REGISTERS // len(shingles)) if len(shingles) < 6 * REGISTERS else 1
        seeds = mix(np.arange(done + 1, done + rounds + 1, dtype=np.uint64))
        hashes = mix(shingles[None, :] ^ seeds[:, None])
        # bucket, then hash round, then value: the first of each bucket is what it keeps
        order = np.arange(rounds, dtype=np.uint64)[:, None] << _VALUE_BITS
        keys = np.sort(((hashes >> _BUCKET_SHIFT << _BUCKET_SHIFT) | order
                        | (hashes & np.uint64((1 << 40) - 1))).ravel())
        buckets = (keys >> _BUCKET_SHIFT).astype(np.int64)
        heads = np.flatnonzero(np.diff(buckets, prepend=-1))
        heads = heads[~filled[buckets[heads]]]
        registers[buckets[heads]] = _compress(keys[heads] & np.uint64((1 << 40) - 1))
        filled[buckets[heads]] = True
        done += rounds
    return registers


def _compress(values: np.ndarray) -> np.ndarray:
    """Leading zeros of 40-bit values in the upper bits, the bits after the leading one below."""
    fraction, exponent = np.frexp(values.astype(np.float64))
    mantissa = np.where(values > 0, (fraction - 0.5) * (2 << MANTISSA_BITS), 0).astype(np.uint16)
    return ((40 - exponent).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | mantissa


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from register rows, less what agrees by chance.

    Two different minima share a compressed value when they fall into the same
    cell; cells are as wide as 0.72 / 2**MANTISSA_BITS of the value on average,
    and the minima follow exponential laws of the set sizes.
    """
    agree = (a == b).mean(axis=1)
    chance = 0.7213 / (1 << MANTISSA_BITS) * size_a * size_b / (size_a + size_b) ** 2
    return (agree - chance) / (1 - chance)


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    def rows(batches):
        np.seterr(over="ignore")
        for batch in batches:
            sizes, keys, registers = [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                sizes.append(len(shingles))
                if len(shingles):
                    keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    registers.append(sketch(shingles).tobytes())
                else:
                    keys.append(None)
                    registers.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(registers, pa.binary())],
                ["id", "n_shingles", "set_key", "registers"])

    schema = T.StructType([docs.schema["id"], T.StructField("n_shingles", T.LongType()),
                           T.StructField("set_key", T.BinaryType()), T.StructField("registers", T.BinaryType())])
    return docs.mapInArrow(rows, schema)


def _band_members(nodes: DataFrame) -> DataFrame:
    """The nodes of each band that two or more share, with the band's smallest node."""
    width = 2 * BAND_WIDTH
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("registers", 1 + width * i, width))
                     for i in range(REGISTERS // BAND_WIDTH)])
    bands = nodes.select("id", F.explode(keys).alias("band"))
    crowded = stored(bands.groupBy("band").agg(F.min("id").alias("centre"), F.max("id").alias("last"))
                     .where("centre <> last").select("band", "centre"))
    return bands.join(crowded, "band")


def _estimated(pairs: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """The pairs whose registers promise a similarity of at least ``least``."""
    side = lambda name: nodes.select(F.col("id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                                     F.col("registers").alias(f"r_{name}"))

    @F.pandas_udf("boolean")
    def promising(r_a: pd.Series, r_b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        table = lambda column: np.frombuffer(b"".join(column), dtype=np.uint16).reshape(-1, REGISTERS)
        return pd.Series(estimated_similarity(table(r_a), table(r_b), n_a.to_numpy(float), n_b.to_numpy(float)) >= least)

    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(promising("r_a", "r_b", "n_a", "n_b")).select("a", "b"))


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    def rows(batches):
        np.seterr(over="ignore")
        for batch in batches:
            similar = []
            for a, b in zip(shingle_sets(batch.column("text_a"), width), shingle_sets(batch.column("text_b"), width)):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                similar.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    side = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(rows, pairs.schema)


def _links_across(members: DataFrame, components: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between nodes that share a band but are in different components so far.

    The smallest node of a band was compared with all others before, so it is left
    out. Each band is cut into blocks, and each pair of blocks is one group.
    """
    others = (members.where("id <> centre").select("band", "id")
              .join(components.withColumnRenamed("node", "id"), "id", "left")
              .select("band", "id", F.coalesce("component", "id").alias("component")))
    mixed = (others.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.count("*").alias("n"))
             .where("low <> high").select("band", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")))
    placed = (others.join(stored(mixed), "band")
              .withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("band", "id", "component", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def rows(group: pa.Table) -> pa.Table:
        np.seterr(over="ignore")
        sets = [s for chunk in group.column("text").chunks for s in shingle_sets(chunk, width)]
        component = pd.factorize(group.column("component").to_pandas())[0]
        own, i, j = (group.column(name).to_numpy() for name in ("own", "i", "j"))
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        x, y = _similar_pairs(sets, left, right, component, percent)
        return pa.table({"a": group.column("id").take(pa.array(x)), "b": group.column("id").take(pa.array(y))})

    id_type = members.schema["id"].dataType
    schema = T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)])
    return placed.join(texts, "id").groupBy("band", "i", "j").applyInArrow(rows, schema).distinct()


def _similar_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, component: np.ndarray,
                   percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of sets in different components that are similar enough.

    Intersection sizes come from products of membership tables over the shared
    shingles, a bounded number of shingles at a time.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[code] > 1
    owner, code = owner[shared], code[shared]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], np.unique(code[order], return_inverse=True)[1]
    both = np.zeros((len(left), len(right)), dtype=np.float32)
    step = 4096
    for first in range(0, int(code[-1]) + 1 if len(code) else 0, step):
        a, b = np.searchsorted(code, [first, first + step])
        table = np.zeros((len(sets), step), dtype=np.float32)
        table[owner[a:b], code[a:b] - first] = 1
        both += table[left] @ table[right].T
    union = sizes[left][:, None] + sizes[right][None, :] - both
    x, y = np.nonzero((100 * both >= percent * union) & (component[left][:, None] != component[right][None, :]))
    return left[x], right[y]
