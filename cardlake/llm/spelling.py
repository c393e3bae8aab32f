"""Group spelling variants: words one edit away from a much more frequent word.

One edit leaves at least one of two disjoint bigrams of a word in place, its pivots.  With
bigrams ranked from rare to common, a word's prefix is its three rarest bigrams.  Of two
near words, the one whose prefix ends earlier in the ranking has pivots that all belong to
the prefix of the other if they are still there.  So pivots are looked up in the prefixes.

The edit lies on one side of the surviving pivot, and the text on its other side is equal.
That side up to the pivot is part of the look-up key, which also fixes the pivot's position.
The edited side joins the key with one character taken out or as it is, so that words which
only share a common bigram never meet.  Levenshtein distance confirms every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.arrow import map_rows
from cardlake.session import work_dir

# Letters of words: A-Z, a-z and the Latin-1 range from U+00C0 to U+00FF.
LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_CHARS, MIN_COUNT = 7, 2
FORM_FACTOR = 10
PREFIX_GRAMS = 3  # any three bigrams hold two disjoint ones
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Columns doc_id and word: every run of ``min_chars`` letters or more, A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(LETTERS + "{%d,}" % min_chars), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")) \
        .select("doc_id", F.translate("word", UPPER, LOWER).alias("word"))


def prefix_places(word: str, ranks: dict[str, int]) -> list[int]:
    """Places of the rarest bigrams of a word, in order; ties with the last one belong to them."""
    order = [ranks[word[i:i + 2]] for i in range(len(word) - 1)]
    last = sorted(order)[PREFIX_GRAMS - 1]
    return [i for i, rank in enumerate(order) if rank <= last]


def choose_pivots(word: str, places: list[int], counts: dict[str, int]) -> tuple[int, int]:
    """The two disjoint bigrams with the fewest holders in total, from left to right.

    ``best`` is the cheapest first pivot for the place at hand: the usual dynamic program
    over intervals, for two of them.
    """
    cheapest, chosen, best, ahead = None, (places[0], places[-1]), None, 0
    for place in places:
        while places[ahead] + 2 <= place:
            cost = counts[word[places[ahead]:places[ahead] + 2]]
            best = min(best or (cost, places[ahead]), (cost, places[ahead]))
            ahead += 1
        if best:
            total = best[0] + counts[word[place:place + 2]]
            if cheapest is None or total < cheapest:
                cheapest, chosen = total, (best[1], place)
    return chosen


def side_keys(fixed: str, edited: str, side: str) -> set[int]:
    """Keys of a word with an edit on one side: all texts that one deletion there can give, and its own."""
    shorter = {edited[:i] + edited[i + 1:] for i in range(len(edited))}
    return {xxhash.xxh3_64_intdigest(f"{side}{fixed} {rest}".encode()) - (1 << 63) for rest in shorter | {edited}}


def near_words(words: DataFrame) -> DataFrame:
    """Columns word, near and near_n: all pairs of different words one edit apart, in both directions.

    ``words`` has distinct words of four letters or more (``word``) with their counts (``n``).
    """
    grams = words.select(F.explode(F.transform(
        F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("gram"))
    # The letters bound this table: there are under 10,000 bigrams, however many words.
    counts = {row.gram: row["count"] for row in grams.groupBy("gram").count().collect()}
    ranks = {gram: i for i, gram in enumerate(sorted(counts, key=lambda g: (counts[g], g)))}

    def pivot_keys(rows: Iterator[tuple]) -> Iterator[tuple]:
        for word, n in rows:
            first, second = choose_pivots(word, prefix_places(word, ranks), counts)
            for key in side_keys(word[:first + 2], word[first + 2:], "<") | side_keys(word[second:], word[:second], ">"):
                yield key, word, n

    def prefix_keys(rows: Iterator[tuple]) -> Iterator[tuple]:
        for word, n in rows:
            for i in prefix_places(word, ranks):
                for key in side_keys(word[:i + 2], word[i + 2:], "<") | side_keys(word[i:], word[:i], ">"):
                    yield key, word, n

    source = words.select("word", "n")
    pivots = map_rows(source, pivot_keys, "key long, a string, a_n long")
    prefixes = map_rows(source, prefix_keys, "key long, b string, b_n long")
    pairs = pivots.join(prefixes, "key").where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                             F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*").distinct()


def _follow(forms: DataFrame, folder: str) -> DataFrame:
    """Columns word and root: the last form reached from each word that has a form.

    Every step leads to a word at least ``FORM_FACTOR`` times as frequent, so doubled
    pointers reach all ends after a few rounds, whatever the number of words.
    """
    spark = forms.sparkSession
    pointers = forms.select("word", F.col("form").alias("root"))
    step = 0
    while True:
        onward = pointers.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = pointers.join(onward, "root", "left")
        moved.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")) \
            .write.parquet(f"{folder}/step={step}")
        moved = spark.read.schema("word string, root string, moved boolean").parquet(f"{folder}/step={step}")
        pointers = moved.select("word", "root")
        if not moved.where("moved").take(1):
            return pointers
        step += 1


def group_variants(words: DataFrame) -> DataFrame:
    """Columns word, form, root, n, n_near and form_n, one row per word.

    ``words`` holds one word per row and occurrence; null words are ignored.  Words of under
    seven code points or with a single occurrence have no row.  Words are near if one
    inserted, deleted or replaced code point turns one into the other.  ``form`` is the near
    word with the largest count (ties: least in code-point order) if that is ten times the
    word's own or more, else null.  ``root`` is the last word reached by following forms,
    or the word itself.
    """
    spark = words.sparkSession
    folder = work_dir(spark, "spelling-variants")
    counted = words.where(F.length("word") >= MIN_CHARS).groupBy("word").agg(F.count("*").alias("n")) \
        .where(F.col("n") >= MIN_COUNT)
    counted.write.parquet(f"{folder}/words")
    counted = spark.read.schema("word string, n long").parquet(f"{folder}/words")

    def least(text: Column, count: Column) -> Column:
        return F.min(F.struct((-count).alias("n"), text.alias("near")))

    near = near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), least(F.col("near"), F.col("near_n")).alias("best"))
    form = F.when(-F.col("best.n") >= FORM_FACTOR * F.col("n"), F.col("best.near"))
    joined = counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form.alias("form"),
        F.when(form.isNotNull(), -F.col("best.n")).alias("form_n"))
    joined.write.parquet(f"{folder}/forms")
    joined = spark.read.schema(joined.schema).parquet(f"{folder}/forms")
    roots = _follow(joined.where("form is not null"), f"{folder}/roots")
    return joined.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
