"""Drop lines that repeat across documents, through sharded perfect-hash arrays.

Repeated lines are spread over shards by hash.  Each shard is a minimal perfect
hash with three compact arrays: the line's whole hash, the number of holders and the first
document that holds the line.  Lines probe the arrays of their shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.arrow import filter_with, map_rows
from cardlake.session import work_dir

MIN_CHARS = 10
SHARD_ROWS = 200_000
SPACE = b" \t\n\r\x0b\x0c"
M1, M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)  # 64-bit mixing factors


def line_hash(line: bytes, min_chars: int = MIN_CHARS) -> int | None:
    """Signed 64-bit hash of a line's key; None if the key is too short to count."""
    key = line.strip(SPACE).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return xxhash.xxh3_64_intdigest(key) - (1 << 63)


def _mix(keys: np.ndarray, level: int) -> np.ndarray:
    x = (keys ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) & (2**64 - 1))) * M1
    x = (x ^ (x >> np.uint64(33))) * M2
    return x ^ (x >> np.uint64(29))


def build_index(keys: np.ndarray) -> list[np.ndarray]:
    """Minimal perfect hash of distinct keys: one bit array per level.

    A key sits at the first level where no other remaining key shares its bit.
    """
    levels, rest = [], keys.astype(np.uint64)
    while len(rest):
        slots = _mix(rest, len(levels)) % np.uint64(2 * len(rest))
        alone = np.bincount(slots.astype(np.int64), minlength=2 * len(rest)) == 1
        levels.append(alone)
        rest = rest[~alone[slots]]
    return levels


def look_up(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Each key's place in 0..n-1; -1, or any place, for keys that were not indexed."""
    places = np.full(len(keys), -1, dtype=np.int64)
    rest, before = np.arange(len(keys)), 0
    for level, bits in enumerate(levels):
        slots = (_mix(keys[rest].astype(np.uint64), level) % np.uint64(len(bits))).astype(np.int64)
        rank = np.cumsum(bits)
        hit = bits[slots]
        places[rest[hit]] = before + rank[slots[hit]] - 1
        rest, before = rest[~hit], before + int(rank[-1])
    return places


def _index_shard(table: pa.Table) -> pa.Table:
    """Arrays of one shard's repeated lines, as one row."""
    keys = table["h"].to_numpy().view(np.uint64)
    levels = build_index(keys)
    place = look_up(levels, keys)
    arrays = {"hashes": keys,
              "counts": np.minimum(table["n"].to_numpy(), 2**32 - 1).astype(np.uint32),
              "firsts": table["first"].to_numpy()}
    row = {"shard": [table["shard"][0].as_py()],
           "sizes": [[len(bits) for bits in levels]],
           "bits": [[np.packbits(bits).tobytes() for bits in levels]]}
    for name, values in arrays.items():
        placed = np.empty_like(values)
        placed[place] = values
        row[name] = [placed.tobytes()]
    return pa.table(row, schema=pa.schema([
        ("shard", pa.int64()), ("sizes", pa.list_(pa.int64())), ("bits", pa.list_(pa.binary())),
        ("hashes", pa.binary()), ("counts", pa.binary()), ("firsts", pa.binary())]))


def _probe_shard(probes: pa.Table, index: pa.Table) -> pa.Table:
    """The (doc_id, h) rows of lines that an earlier document holds."""
    if index.num_rows and probes.num_rows:
        row = index.slice(0, 1).to_pylist()[0]
        levels = [np.unpackbits(np.frombuffer(b, dtype=np.uint8), count=n).astype(bool)
                  for n, b in zip(row["sizes"], row["bits"])]
        keys = probes["h"].to_numpy().view(np.uint64)
        place = look_up(levels, keys)
        hashes = np.frombuffer(row["hashes"], dtype=np.uint64)
        firsts = np.frombuffer(row["firsts"], dtype=np.int64)
        known = (place >= 0) & (hashes[place] == keys)
        drop = known & (firsts[place] != probes["doc_id"].to_numpy())
        return probes.select(["doc_id", "h"]).filter(pa.array(drop))
    return probes.select(["doc_id", "h"]).slice(0, 0)


def _spread_probes(lines: DataFrame, index: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add ``copy`` to both sides, so that about 2 * SHARD_ROWS lines at most share shard and copy.

    Every line probes, repeated or not, so all of them count.  Each copy has its own row of
    the index.  Lines of shards without an index are left out.
    """
    # There is one row per shard here, so the table of copies stays small.
    copies = lines.groupBy("shard").agg(F.ceil(F.count("*") / (2 * SHARD_ROWS)).cast("long").alias("copies"))
    probes = lines.join(F.broadcast(copies.join(index.select("shard"), "shard")), "shard") \
        .withColumn("copy", F.pmod(F.xxhash64("doc_id", "h"), F.col("copies"))).drop("copies")
    index = index.join(copies, "shard") \
        .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))).drop("copies")
    return probes, index


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Remove lines found in several documents, except from the smallest doc_id.

    Lines are compared without white space at their ends and with A-Z in lower case;
    keys shorter than ``min_chars`` code points always stay.  ``text`` holds what is
    left, and n_lines and n_dropped are added (columns of the same names are replaced).
    Null and empty texts are one empty line.  Rows that share a doc_id are one document;
    rows without doc_id stay as they are.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "repeated-lines")

    def keys(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            for h in {line_hash(line, min_chars) for line in text.split(b"\n")} - {None}:
                yield doc_id, h

    source = docs.where("doc_id is not null and text is not null") \
        .select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    map_rows(source, keys, "doc_id long, h long").write.parquet(f"{folder}/lines")
    lines = spark.read.schema("doc_id long, h long").parquet(f"{folder}/lines")
    repeated = lines.groupBy("h").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"),
                                      F.max("doc_id").alias("last")).where("first < last").drop("last")
    repeated.write.parquet(f"{folder}/repeated")
    repeated = spark.read.schema("h long, n long, first long").parquet(f"{folder}/repeated")
    total = repeated.agg(F.count("*"), F.sum("n")).first()
    shards = max(1, total[0] // SHARD_ROWS + 1, (total[1] or 0) // (4 * SHARD_ROWS) + 1)
    shard = F.pmod(F.xxhash64("h"), F.lit(shards))
    index = repeated.withColumn("shard", shard).groupBy("shard").applyInArrow(
        _index_shard, "shard long, sizes array<long>, bits array<binary>, hashes binary, "
                      "counts binary, firsts binary")
    index.write.parquet(f"{folder}/index")
    probes, index = _spread_probes(lines.withColumn("shard", shard), spark.read.parquet(f"{folder}/index"))
    drops = probes.groupBy("shard", "copy").cogroup(index.groupBy("shard", "copy")) \
        .applyInArrow(_probe_shard, "doc_id long, h long") \
        .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("h").alias("_drops"))

    docs = docs.drop("n_lines", "n_dropped")
    joined = docs.join(drops, docs["doc_id"] == drops["_id"], "left").drop("_id")
    at = docs.columns.index("text")

    def rebuild(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *row, drop in rows:
            text = row[at]
            found = (text or "").split("\n")
            kept = found
            if drop:
                gone = set(drop)
                kept = [x for x in found if line_hash(x.encode(), min_chars) not in gone]
                row[at] = "\n".join(kept)
            yield *row, len(found), len(found) - len(kept)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_rows(joined, rebuild, f"{schema}, n_lines long, n_dropped long")


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents with their own columns only, without lines that an earlier one holds."""
    return filter_with(docs, {"n_lines", "n_dropped"}, lambda df: drop_repeated_lines(df, min_chars))


def line_digests(docs: DataFrame) -> DataFrame:
    """Line counts and the SHA-256 of the text that stays, per document."""
    return drop_repeated_lines(docs.select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
