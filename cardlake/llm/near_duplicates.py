"""Near-duplicate documents by MinHash bands, exact confirmation and graph components.

1. Documents with the same set of word shingles form one class; one member stands for it.
2. Each class has many universal-hash minima.  Classes that agree on a band of minima
   share a bucket.
3. In each bucket, all members are compared with one pivot.  Buckets whose members are
   all connected are finished.
4. Other buckets are split into blocks of bounded size, and every two blocks meet in one
   task.  It compares members of different components and returns only links that join two.
   So every pair of a bucket is compared or connected already, but a large group of copies
   never turns into rows for all its pairs.
5. Pairs whose minima agree enough are confirmed on their full shingle sets.
6. Links become components by alternating large-star and small-star steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.arrow import map_rows
from cardlake.llm.shingles import hash_family, shingle_hashes
from cardlake.session import work_dir

SHINGLE_WORDS = 4
PERCENT = 80
BANDS, ROWS = 32, 4
BLOCK_ROWS, BLOCK_BYTES = 4000, 32_000_000
# Six standard deviations of the estimate below the threshold: no true link is lost here.
MIN_AGREEING = int(BANDS * ROWS * (PERCENT / 100 - 6 * (0.16 / (BANDS * ROWS)) ** 0.5))


def shingle_set(text: bytes | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct shingle hashes of a text, sorted; A-Z count as lower case."""
    return np.unique(shingle_hashes((text or b"").lower().split(), size))


def _signature(shingles: np.ndarray, family) -> np.ndarray:
    minima = np.full(BANDS * ROWS, 2**32 - 1, dtype=np.uint32)
    a, b = family[0][:, None], family[1][:, None]
    for start in range(0, len(shingles), 2048):
        values = (shingles[None, start:start + 2048] * a + b) >> np.uint64(32)
        minima = np.minimum(minima, values.min(axis=1).astype(np.uint32))
    return minima


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Columns node and component (its smallest node) for undirected edges ``a``, ``b``."""
    spark = edges.sparkSession
    state = None
    for step in range(100):
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .union(least.select("a", F.col("m").alias("b"))).where("a != b").distinct()
        small.write.parquet(f"{folder}/step={step}")
        edges = spark.read.schema("a long, b long").parquet(f"{folder}/step={step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
    raise RuntimeError("components did not settle")


def _confirm(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """Pairs whose full shingle sets overlap by the threshold or more."""
    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        last, left = None, None
        for a, b, text_a, text_b in rows:
            if last != (a, text_a):
                last, left = (a, text_a), shingle_set(text_a, size)
            right = shingle_set(text_b, size)
            common = len(np.intersect1d(left, right, assume_unique=True))
            if 100 * common >= PERCENT * (len(left) + len(right) - common):
                yield a, b

    joined = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
    return map_rows(joined.select("a", "b", "text_a", "text_b"), compare, "a long, b long")


def _links_in_block(rows: list[tuple], size: int) -> Iterator[tuple]:
    """Confirmed links that join members of different components, at most one per component.

    A pair that shares several bands is compared in the first of them only.
    """
    band = rows[0][3]
    nodes, components, counts, slots = np.array([row[4:8] for row in rows], dtype=np.int64).T.copy()
    signatures = np.frombuffer(b"".join(row[8] for row in rows), dtype=np.uint32).reshape(len(rows), -1)
    sets: dict[int, np.ndarray] = {}

    def shingles(i: int) -> np.ndarray:
        if i not in sets:
            sets[i] = shingle_set(rows[i][9], size)
        return sets[i]

    across = rows[0][1] != rows[0][2]
    for i in range(len(rows) - 1):
        later = slice(i + 1, None)
        fits = (components[later] != components[i]) & (100 * np.minimum(counts[later], counts[i])
                                                       >= PERCENT * np.maximum(counts[later], counts[i]))
        if across:
            fits &= slots[later] != slots[i]
        others = np.flatnonzero(fits) + i + 1
        same = signatures[others] == signatures[i]
        likely = np.count_nonzero(same, axis=1) >= MIN_AGREEING
        first = same[likely].reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1) == band
        for j in others[likely][first].tolist():
            if components[i] == components[j]:
                continue
            left, right = shingles(i), shingles(j)
            at = np.minimum(np.searchsorted(left, right), len(left) - 1)
            common = np.count_nonzero(left[at] == right)
            if 100 * common >= PERCENT * (len(left) + len(right) - common):
                components[components == components[j]] = components[i]
                yield int(nodes[i]), int(nodes[j])


def _class_components(spark: SparkSession, classes: DataFrame, texts: DataFrame, folder: str,
                      size: int) -> DataFrame:
    """Components of linked classes (columns node and component); classes without links have no row."""
    def bands(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, signature in rows:
            for band in range(BANDS):
                part = signature[4 * ROWS * band:4 * ROWS * (band + 1)]
                yield xxhash.xxh3_64_intdigest(part, seed=band) - (1 << 63), band, node

    def agree(rows: Iterator[tuple]) -> Iterator[tuple]:
        for a, b, left, right in rows:
            same = np.frombuffer(left, dtype=np.uint32) == np.frombuffer(right, dtype=np.uint32)
            if same.sum() >= MIN_AGREEING:
                yield a, b

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, block in groupby(rows, key=lambda row: row[:3]):
            yield from _links_in_block(list(block), size)

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    members = map_rows(classes.select("node", "signature"), bands, "bucket long, band int, node long")
    shared = members.groupBy("bucket").agg(F.min("node").alias("pivot"), F.max("node").alias("last")) \
        .where("pivot < last").drop("last")
    members = saved(members.join(shared, "bucket"), "members")
    met = members.where("node != pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    ends = classes.select("node", "signature", "n_shingles")
    signed = met.join(ends.toDF("a", "left", "n_a"), "a").join(ends.toDF("b", "right", "n_b"), "b") \
        .where(f"100 * least(n_a, n_b) >= {PERCENT} * greatest(n_a, n_b)").select("a", "b", "left", "right")
    links = saved(_confirm(map_rows(signed, agree, "a long, b long"), texts, size), "links/step=pivots")
    components = connected_components(links, f"{folder}/components-of-pivots")

    members = members.drop("pivot").join(components, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    measured = texts.toDF("node", "text").select("node", F.octet_length("text").alias("bytes"))
    unsettled = members.join(measured, "node").groupBy("bucket").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi"),
        F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("bytes") / BLOCK_BYTES)).cast("int").alias("blocks")) \
        .where("lo < hi").select("bucket", "blocks")
    # Every two blocks of a bucket meet in one group, whose size is bounded.
    slot = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    blocks = members.join(unsettled, "bucket").withColumn("slot", slot) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("bucket", F.least("slot", "other").alias("i"), F.greatest("slot", "other").alias("j"),
                "band", "node", "component", "slot")
    blocks = blocks.join(classes, "node").join(texts.toDF("node", "text"), "node") \
        .select("bucket", "i", "j", "band", "node", "component", "n_shingles", "slot", "signature", "text") \
        .repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
    more = saved(map_rows(blocks, compare, "a long, b long"), "links/step=blocks")
    return connected_components(more.union(components.toDF("a", "b")), f"{folder}/components")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns doc_id, n_shingles, component_id and kept, one row per row of ``docs``.

    Documents are linked if their sets of word shingles overlap by 80 percent or more.
    component_id is the smallest doc_id of the linked group and kept marks that document.
    Null, empty and blank texts are linked with nothing.  Rows that share a doc_id are
    one document for links.  Rows without doc_id are kept, with a null component.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))

    def sign(rows: Iterator[tuple]) -> Iterator[tuple]:
        family = hash_family(BANDS * ROWS)
        for doc_id, text in rows:
            shingles = shingle_set(text, shingle_words)
            yield (doc_id, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()),
                   _signature(shingles, family).tobytes())

    schema = "doc_id long, n_shingles long, set_id binary, signature binary"
    map_rows(source, sign, schema).write.parquet(f"{folder}/signatures")
    signed = spark.read.schema(schema).parquet(f"{folder}/signatures")
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    same = filled.groupBy("set_id").agg(F.min("doc_id").alias("node"))
    classes = filled.join(same, "set_id").where("doc_id = node") \
        .dropDuplicates(["node"]).select("node", "n_shingles", "signature")
    components = _class_components(spark, classes, source, folder, shingle_words)

    member = filled.select("doc_id", "set_id").join(same, "set_id")
    member = member.join(components, "node", "left").withColumn("node", F.coalesce("component", "node"))
    member = member.groupBy("doc_id").agg(F.min("node").alias("component_id"))
    grouped = signed.select("doc_id", "n_shingles").join(member, "doc_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"),
                          F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns."""
    dropped = near_duplicate_groups(docs, shingle_words).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
