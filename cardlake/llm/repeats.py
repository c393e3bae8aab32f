"""Remove passages that start earlier in the corpus, byte by byte.

Equal windows of 100 bytes are found as a radix sort cut off at that depth would find
them: by passes that order by more and more bytes and go on only with what is still
together.

1. The first digit is the anchor: the 32-byte string in the window with the smallest hash.
   Neighbouring windows share their anchor, so a run of windows is one row.
2. The second is the 93 bytes that eight neighbouring windows, counted from the anchor,
   have in common.  Such a cell is one row.
3. The last is the window itself.

In every pass, rows that are alone drop out, runs of equal bytes are whole repeats of the
first of them, and only that first one goes to the next pass, if its digit has other runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.arrow import map_rows, read_rows
from cardlake.llm.shingles import mixed
from cardlake.llm.tables import remove_table, save_table
from cardlake.session import work_dir

WINDOW, ANCHOR, CELL = 100, 32, 8
CORE = WINDOW - CELL + 1
_random = np.random.default_rng(100)
BYTE_CODES = _random.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS = _random.integers(0, 2**63, 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# ``at`` is where the digit starts, counted from the first window.
RUN_SCHEMA = "digit long, run long, doc_id long, tag long, start int, n int, at int"


def string_hashes(text: bytes) -> dict[int, np.ndarray]:
    """Hashes of all strings of 1, 2, 4, up to 64 bytes of a text."""
    hashes = {1: BYTE_CODES[np.frombuffer(text, dtype=np.uint8)]}
    for level in range(6):
        size = 1 << level
        half = hashes[size]
        hashes[2 * size] = half[:-size] * FACTORS[level] + half[size:]
    return hashes


def window_hashes(hashes: dict[int, np.ndarray]) -> np.ndarray:
    """Hashes of all windows (at least one)."""
    n = len(hashes[1]) - WINDOW + 1
    return mixed(hashes[64][:n] * FACTORS[6] + hashes[32][64:64 + n] * FACTORS[7] + hashes[4][96:96 + n])


def _run_hashes(windows: np.ndarray, starts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Hashes of all bytes under runs of ``n`` windows."""
    return mixed(windows[starts] * FACTORS[8] + windows[starts + n - 1] * FACTORS[9] + n.astype(np.uint64))


def window_runs(text: bytes) -> tuple[np.ndarray, ...]:
    """Anchor hash, run hash, start, number of windows and anchor place for each run of a text."""
    hashes = string_hashes(text)
    anchors, windows = mixed(hashes[ANCHOR]), window_hashes(hashes)
    least = (anchors & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(anchors), dtype=np.uint64)
    for size in (1, 2, 4, 8, 16, 32):
        least = np.minimum(least[:-size], least[size:])
    reach = WINDOW - ANCHOR + 1 - 64
    at = (np.minimum(least[:-reach], least[reach:]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
    n = np.diff(np.append(starts, len(at)))
    return anchors[at[starts]], _run_hashes(windows, starts, n), starts, n, at[starts] - starts


def split_runs(text: bytes, runs: list[dict], cells: bool) -> tuple[np.ndarray, ...]:
    """The cells of runs or, if these are cells already, their single windows; columns as above."""
    hashes = string_hashes(text)
    windows = window_hashes(hashes)
    start, n, at = np.array([(r["start"], r["n"], r["at"]) for r in runs], dtype=np.int64).T
    run = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(run)) - (np.cumsum(n) - n - start)[run]
    core = (start + at)[run]
    if cells:
        core = core - (core - place) // CELL * CELL
        first = np.flatnonzero(np.concatenate([[True], (np.diff(core) != 0) | (np.diff(run) != 0)]))
        n = np.diff(np.append(first, len(run)))
        place, core = place[first], core[first]
    else:
        n = np.ones(len(place), dtype=np.int64)
    digit = mixed(hashes[64][core] * FACTORS[10] + hashes[32][core + CORE - 32] * FACTORS[11])
    return digit, _run_hashes(windows, place, n), place, n, core - place


def _batch(doc_id: int, tag: int, found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    digit, run, *places = found
    same = [pa.array(np.full(len(run), value, dtype=np.int64)) for value in (doc_id, tag)]
    return pa.RecordBatch.from_arrays(
        [pa.array(digit.view(np.int64)), pa.array(run.view(np.int64)), *same,
         *[pa.array(p.astype(np.int32)) for p in places]],
        names=["digit", "run", "doc_id", "tag", "start", "n", "at"])


def _find_runs(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for doc_id, tag, text in read_rows(source):
        if len(text) >= WINDOW:
            yield _batch(doc_id, tag, window_runs(text))


def _split(cells: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def split(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, tag, text, runs in read_rows(source):
            yield _batch(doc_id, tag, split_runs(text, runs, cells))
    return split


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Columns doc_id, tag and spans: byte ranges (start, end) that start earlier elsewhere.

    ``docs`` has doc_id, tag and binary text; a document is a pair of doc_id and tag.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "repeated-passages")
    texts = docs.select("doc_id", "tag", "text")

    runs = save_table(texts.mapInArrow(_find_runs, RUN_SCHEMA), f"{folder}/passes/all")
    shared = runs.groupBy("digit").agg(F.count("*").alias("holders")).where("holders > 1").select("digit")
    rows = save_table(runs.join(shared, "digit"), f"{folder}/passes/runs")
    remove_table(spark, f"{folder}/passes/all")
    for step, finer in (("runs", "cells"), ("cells", "windows"), ("windows", None)):
        kinds = save_table(rows.groupBy("digit", "run").agg(
            F.min(F.struct("doc_id", "tag", "start", "n", "at")).alias("first"), F.count("*").alias("holders")),
            f"{folder}/passes/kinds-of-{step}")
        copies = rows.join(kinds.where("holders > 1").select("digit", "run", "first"), ["digit", "run"]) \
            .where(F.struct("doc_id", "tag", "start") != F.struct("first.doc_id", "first.tag", "first.start")) \
            .select("doc_id", "tag", "start", (F.col("start") + F.col("n") + WINDOW - 1).alias("end"))
        save_table(copies, f"{folder}/spans/step={step}")
        if finer:
            several = kinds.groupBy("digit").agg(F.count("*").alias("kinds")).where("kinds > 1").select("digit")
            firsts = kinds.join(several, "digit").select("first.*").groupBy("doc_id", "tag") \
                .agg(F.collect_list(F.struct("start", "n", "at")).alias("runs"))
            rows = save_table(texts.join(firsts, ["doc_id", "tag"]).select("doc_id", "tag", "text", "runs")
                              .mapInArrow(_split(finer == "cells"), RUN_SCHEMA), f"{folder}/passes/{finer}")
    remove_table(spark, f"{folder}/passes")
    return spark.read.schema("doc_id long, tag long, start int, end int").parquet(f"{folder}/spans") \
        .groupBy("doc_id", "tag").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Columns doc_id, n_bytes, n_removed, n_spans and kept (binary), one row per row.

    A byte goes if a 100-byte string over it also starts earlier: in a smaller doc_id or
    further ahead in the same document.  Null texts are empty.  Rows without doc_id come
    before all others.  Of rows that share a doc_id, those with equal texts are one
    document, and others are ordered by a hash of the text.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    source = docs.select(F.col("doc_id").cast("long").alias("given"),
                         F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc_id"),
                         F.xxhash64(text).alias("tag"), text.alias("text"))

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, spans in rows:
            kept, n_spans, last = [], 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans or []):
                if start > last or not n_spans:
                    kept.append(text[last:start])
                    n_spans += 1
                last = max(last, end)
            kept = b"".join([*kept, text[last:]])
            yield doc_id, len(text), len(text) - len(kept), n_spans, kept

    spans = repeated_spans(source.select("doc_id", "tag", "text"))
    return map_rows(source.join(spans, ["doc_id", "tag"], "left").select("given", "text", "spans"), cut,
                    "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def passage_digests(docs: DataFrame) -> DataFrame:
    """Bytes and runs removed, and the SHA-256 of the bytes that stay, per document."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))
