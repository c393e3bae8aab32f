"""Reject documents whose text statistics are outliers for their language and source.

Each group of language and source gets a robust centre and covariance: the estimate with
minimum covariance determinant, found by keeping the three quarters of documents nearest
to the last estimate and estimating again.  Documents far from the centre, by Mahalanobis
distance, are rejected.

Small groups say little about themselves.  So each estimate is a weighted mean of the group's
own and that of its language, which is blended with that of all documents in the same way:
the more documents a group has, the more its own estimate counts.  Everything is built-in
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.session import work_dir

MEASURES = ["length", "word_length", "symbols", "lines", "repeats"]
# Least standard deviation of each measure, so that constant ones do not reject tiny changes.
LEAST_SPREAD = {"length": 0.3, "word_length": 0.1, "symbols": 0.1, "lines": 0.1, "repeats": 0.1}
MEDIAN_CHI2 = 4.351  # median of chi-square with five degrees of freedom
LARGEST_CHI2 = 35.9  # exceeded by one in a million of normal vectors
STEPS = 4
WIDER_WEIGHT = 50  # a group's own estimate counts as much as the wider one at so many documents
ALL_DOCUMENTS = 0  # group_key of the group that holds every document
SPACE = " \t\n\x0b\x0c\r"


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of whole texts."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACE, "") != "")
    words = docs.select("*", F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("_words"),
                        lines.alias("_lines"))
    hashes = F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    windows = words.select("*", hashes.alias("_hashes"))
    ordered = F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), F.sort_array(
        F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    ordered = windows.select("*", ordered.alias("_ordered"))

    def repeated(w: Column, k: Column) -> Column:
        before = F.when(k > 0, F.get("_ordered", k - 1)["h"] == w["h"])
        return F.coalesce(before, F.lit(False)) | F.coalesce(F.get("_ordered", k + 1)["h"] == w["h"], F.lit(False))

    covered = F.flatten(F.transform(F.filter("_ordered", repeated), lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2)))
    return ordered.select(
        *[F.col(c) for c in docs.columns],
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_repeat_words"))


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``d2``, the squared Mahalanobis distance to the estimate of the row's group."""
    near = rows.join(estimates, "group_key")
    solved: list[str] = []
    for i, name in enumerate(MEASURES):
        rest = F.col(name) - F.col(f"mean_{i}")
        for j in range(i):
            rest = rest - F.col(f"root_{i}_{j}") * F.col(f"z_{j}")
        near = near.withColumn(f"z_{i}", rest / F.col(f"root_{i}_{i}"))
        solved.append(f"z_{i} * z_{i}")
    return near.select(*rows.columns, F.expr(" + ".join(solved)).alias("d2"))


GROUP = ["group_key", "wider_key", "level"]
PAIRS = [(i, j) for i in range(len(MEASURES)) for j in range(i + 1)]


def _blend(groups: DataFrame, names: list[str]) -> DataFrame:
    """Replace figures of each group by their weighted mean with those of the wider group.

    ``groups`` has ``n`` and the columns of GROUP: level 0 is all documents, 1 a language and
    2 a source in a language.
    """
    wider = blended = groups.where("level = 0")
    for level in (1, 2):
        own = F.col("n") / (F.col("n") + WIDER_WEIGHT)
        above = wider.select(F.col("group_key").alias("wider_key"), *[F.col(c).alias(f"wider_{c}") for c in names])
        wider = groups.where(F.col("level") == level).join(above, "wider_key").select(
            *GROUP, "n", *[(own * F.col(c) + (1 - own) * F.col(f"wider_{c}")).alias(c) for c in names])
        blended = blended.unionByName(wider)
    return blended


def _with_roots(estimates: DataFrame) -> DataFrame:
    """Blended means and the Cholesky roots of the blended covariances."""
    means = [f"mean_{i}" for i in range(len(MEASURES))]
    found = _blend(estimates, means + [f"cov_{i}_{j}" for i, j in PAIRS])
    for i, j in PAIRS:
        value = F.col(f"cov_{i}_{j}")
        for k in range(j):
            value = value - F.col(f"root_{i}_{k}") * F.col(f"root_{j}_{k}")
        least = LEAST_SPREAD[MEASURES[i]] ** 2
        value = F.sqrt(F.greatest(value, F.lit(0.0)) + least) if i == j else value / F.col(f"root_{j}_{j}")
        found = found.withColumn(f"root_{i}_{j}", value)
    return found.select("group_key", *means, *[f"root_{i}_{j}" for i, j in PAIRS])


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and covariance of each group."""
    means = [F.avg(name).alias(f"mean_{i}") for i, name in enumerate(MEASURES)]
    covariances = [F.covar_pop(MEASURES[i], MEASURES[j]).alias(f"cov_{i}_{j}") for i, j in PAIRS]
    return rows.groupBy(*GROUP).agg(F.count("*").alias("n"), *means, *covariances)


def reject_outliers(docs: DataFrame) -> DataFrame:
    """Add the text statistics, base_failed and kept to every document.

    base_failed: under 50 words, or more than half of the words in repeated windows.
    Other documents are judged within their language and source (null is a value of its
    own), by an estimate that leans on the language and on all documents the more, the fewer
    documents share both.  Null text has no words.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "text-statistics")
    n = F.col("n_words")
    lang, source = F.coalesce("lang", F.lit("\0")), F.coalesce("source", F.lit("\0"))
    measured = text_statistics(docs.select("doc_id", "lang", "source", "text")).select(
        "doc_id", F.xxhash64(lang).alias("lang_key"), F.xxhash64(lang, source).alias("source_key"),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    measured.write.parquet(path)
    measured = spark.read.schema(measured.schema).parquet(path)
    judged = measured.select(
        "*", ((n < 50) | (100 * F.col("n_repeat_words") > 50 * n)).alias("base_failed"),
        F.log(F.greatest(n, F.lit(1))).alias("length"),
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(n, F.lit(1))).alias("word_length"),
        *[F.sqrt(F.col(c) / F.greatest(n, F.lit(1))).alias(name) for c, name in
          [("n_symbols", "symbols"), ("n_dup_lines", "lines"), ("n_repeat_words", "repeats")]])

    def saved(df: DataFrame, name: str) -> DataFrame:
        # Tables of one row per group are written, so that Spark knows their size when it joins them.
        df.write.parquet(f"{path}-{name}")
        return spark.read.schema(df.schema).parquet(f"{path}-{name}")

    passed = judged.where("not base_failed")
    everything = F.lit(ALL_DOCUMENTS).cast("long")

    def group(key, wider, level: int) -> Column:
        return F.struct(F.col(key).alias("group_key") if isinstance(key, str) else key.alias("group_key"),
                        (F.col(wider) if isinstance(wider, str) else wider).alias("wider_key"), F.lit(level).alias("level"))

    sample = saved(passed.select(F.explode(F.array(
        group("source_key", "lang_key", 2), group("lang_key", everything, 1), group(everything, everything, 0)))
        .alias("g"), *MEASURES).select("g.*", *MEASURES), "sample")
    medians = saved(sample.groupBy("group_key").agg(
        *[F.percentile_approx(m, 0.5, 1000).alias(f"mean_{i}") for i, m in enumerate(MEASURES)]), "medians")
    spread = [F.percentile_approx(F.abs(F.col(m) - F.col(f"mean_{i}")), 0.5, 1000) * 1.4826 + LEAST_SPREAD[m]
              for i, m in enumerate(MEASURES)]
    estimate = sample.join(medians, "group_key").groupBy(*GROUP).agg(
        F.count("*").alias("n"), *[F.first(f"mean_{i}").alias(f"mean_{i}") for i in range(len(MEASURES))],
        *[(spread[i] * spread[i] if i == j else F.lit(0.0)).alias(f"cov_{i}_{j}") for i, j in PAIRS])
    for step in range(STEPS):
        roots = saved(_with_roots(saved(estimate, f"estimate-{step}")), f"roots-{step}")
        near = _with_distance(sample, roots)
        limit = saved(near.groupBy("group_key").agg(F.percentile_approx("d2", 0.75, 1000).alias("limit")), f"limit-{step}")
        estimate = _estimate(near.join(limit, "group_key").where("d2 <= limit"))
    roots = saved(_with_roots(saved(estimate, "estimate")), "roots")
    # The nearest three quarters spread less than all: scale so that medians agree.
    scale = _with_distance(sample, roots).groupBy(*GROUP).agg(
        F.count("*").alias("n"), F.greatest(F.percentile_approx("d2", 0.5, 1000) / MEDIAN_CHI2, F.lit(1.0)).alias("scale"))
    scale = saved(_blend(saved(scale, "own-scale"), ["scale"]).select("group_key", "scale"), "scale")
    outliers = _with_distance(passed.withColumn("group_key", F.col("source_key")), roots).join(scale, "group_key") \
        .withColumn("outlier", F.col("d2") > LARGEST_CHI2 * F.col("scale"))
    failed = judged.where("base_failed").withColumn("outlier", F.lit(False))
    output = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
              (~F.col("base_failed") & ~F.col("outlier")).alias("kept")]
    return outliers.select(*output).union(failed.select(*output))
