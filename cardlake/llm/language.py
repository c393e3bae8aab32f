"""Language identification by rank-order profiles of character n-grams.

Each language has a profile: its most frequent n-grams (one to three characters,
with word edges) in order.  A document's own most frequent n-grams are compared
with every profile by how far each one is out of place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.arrow import filter_with, map_rows
from cardlake.session import work_dir

UNKNOWN = "und"
PROFILE_GRAMS = 400
CHUNK_CHARS = 500_000


def _codes(text: str) -> np.ndarray:
    """Code points in lower case; each run of other characters is one space."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), dtype=np.uint32)
    used, places = np.unique(points, return_inverse=True)
    letters = np.array([chr(c).isalpha() for c in used.tolist()], dtype=bool)
    points = np.where(letters[places], points, 32).astype(np.uint64)
    keep = np.ones(len(points), dtype=bool)
    keep[1:] = (points[1:] != 32) | (points[:-1] != 32)
    return np.concatenate([[np.uint64(32)], points[keep], [np.uint64(32)]])


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a whole text, as 21 bits per character, and their counts."""
    c = _codes(text)
    pairs = (c[:-1] << np.uint64(21)) | c[1:]
    triples = (pairs[:-1] << np.uint64(21)) | c[2:]
    grams = np.concatenate([c, pairs, triples])
    return np.unique(grams[(grams != 32)], return_counts=True)


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def learn_profiles(labelled: DataFrame, size: int = PROFILE_GRAMS) -> DataFrame:
    """Columns lang, gram, rank: each language's ``size`` most frequent n-grams.

    Rows without text or lang teach nothing.  Ties rank by n-gram.
    """
    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        held: dict[str, list[str]] = {}
        sizes: dict[str, int] = {}

        def flush(lang: str) -> Iterator[tuple]:
            grams, counts = ngram_counts(" ".join(held.pop(lang)))
            sizes.pop(lang)
            for gram, n in zip(grams.astype(np.int64).tolist(), counts.tolist()):
                yield lang, gram, n

        for lang, text in rows:
            held.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] > CHUNK_CHARS:
                yield from flush(lang)
        for lang in list(held):
            yield from flush(lang)

    known = labelled.where("text is not null and lang is not null").select("lang", "text")
    counts = map_rows(known, count, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # Keep a language's leading n-grams of each slice first: no task sorts all of them.
    order = [F.desc("n"), F.asc("gram")]
    sliced = counts.withColumn("slice", F.pmod(F.xxhash64("gram"), F.lit(64)))
    leading = sliced.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "slice").orderBy(*order))).where(F.col("rank") <= size)
    return leading.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= size) \
        .select("lang", "gram", "rank")


def predict_language(docs: DataFrame, profiles: DataFrame, size: int = PROFILE_GRAMS) -> DataFrame:
    """Add lang_pred and score (0 to 1) to every row of ``docs``, read from ``text``.

    Text that is null or has no letter gives ``und`` and 0, as does every text when
    there are no profiles.  Equal distances go to the first language by name.  The
    profiles, ``size`` rows per language, are sent to the tasks.  Columns of the same
    names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    table: dict[str, list[tuple[int, int]]] = {}
    for lang, gram, rank in profiles.collect():
        table.setdefault(lang, []).append((gram, rank))
    langs = sorted(table)
    grams = np.array(sorted({g for rows in table.values() for g, _ in rows}), dtype=np.int64)
    ranks = np.full((len(langs), len(grams) + 1), -1, dtype=np.int64)
    for i, lang in enumerate(langs):
        for gram, rank in table[lang]:
            ranks[i, np.searchsorted(grams, gram)] = rank

    def predict(text: str | None) -> tuple[str, float]:
        if not langs or not _has_letter(text):
            return UNKNOWN, 0.0
        found, counts = ngram_counts(text)
        found = found.astype(np.int64)
        top = found[np.lexsort((found, -counts))[:size]]
        at = np.searchsorted(grams, top)
        at[(at < len(grams)) & (grams[np.minimum(at, len(grams) - 1)] != top)] = len(grams)
        theirs = ranks[:, at]
        out_of_place = np.where(theirs < 0, size, np.abs(theirs - np.arange(1, len(top) + 1)))
        distance = out_of_place.sum(axis=1)
        best = int(np.argmin(distance))
        return langs[best], float(1 - distance[best] / (size * len(top)))

    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    at = docs.columns.index("text")
    return map_rows(docs, lambda rows: (row + predict(row[at]) for row in rows),
                    ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema))


def held_out_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language after learning from three quarters of them.

    Returns doc_id, held_out (not learned from), lang_pred and score.
    """
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = learn_profiles(docs.where(~fold))
    return predict_language(docs.select("doc_id", fold.alias("held_out"), "text"), profiles).drop("text")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Drop documents without any recognisable language; keep all columns.

    Languages are learned from the rows that have ``lang``.  If none has, every text with
    a letter stays.
    """
    path = f"{work_dir(docs.sparkSession, 'languages')}/profiles"
    learn_profiles(docs).write.parquet(path)
    profiles = docs.sparkSession.read.schema("lang string, gram long, rank int").parquet(path)
    if profiles.isEmpty():
        at = docs.columns.index("text")
        return map_rows(docs, lambda rows: (row for row in rows if _has_letter(row[at])),
                        ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema))
    return filter_with(docs, {"lang_pred", "score"},
                       lambda df: predict_language(df, profiles).where(F.col("lang_pred") != UNKNOWN))
