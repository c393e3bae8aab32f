"""Find benchmark passages in documents by Wu-Manber search over words.

A pattern is a run of words of a benchmark item.  The search looks at the last two
words of a window: a shift table says how far no pattern can end, a bucket lists the
patterns that end there, and direct comparison confirms an occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.arrow import filter_with, map_rows

WINDOW_WORDS = 10
BLOCK_ITEMS = 20_000
# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32
             for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


class PatternSearch:
    """Patterns of one length, each with the items that contain it."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(2, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = {}
        self.furthest = length - self.block + 1
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                part = pattern[end - self.block:end]
                self.shift[part] = min(self.shift.get(part, self.furthest), length - end)
            self.buckets.setdefault(pattern[-self.block:], {})[pattern] = items

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start and items of every occurrence."""
        end, block, shift, furthest = self.length, self.block, self.shift, self.furthest
        while end <= len(words):
            last = tuple(words[end - block:end])
            step = shift.get(last, furthest)
            if not step:
                items = self.buckets[last].get(tuple(words[end - self.length:end]))
                if items is not None:
                    yield end - self.length, items
                step = 1
            end += step


def build_searches(items: list[tuple[str, bytes]], window: int = WINDOW_WORDS) -> list[PatternSearch]:
    """One search for each pattern length; only short items have patterns under ``window``."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item_id, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            by_length.setdefault(length, {}).setdefault(tuple(words[start:start + length]), set()).add(item_id)
    return [PatternSearch(n, patterns) for n, patterns in sorted(by_length.items())]


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Add n_words, hit_spans (start and end word) and items (sorted ids) to each document.

    Items go to the tasks in blocks of at most ``BLOCK_ITEMS``; every block is searched
    in all documents, so the benchmark may have any size.  Null texts and item ids have
    no words and no name; spans may overlap.  Columns of the same names are replaced.
    """
    docs = docs.drop("n_words", "hit_spans", "items")
    at = docs.columns.index("text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    schema = f"{fields}, n_words long, hit_spans array<array<int>>, items array<string>"
    found = docs.select("*", F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<array<int>>").alias("hit_spans"),
                        F.array().cast("array<string>").alias("items"))

    def search_with(block):
        def search(rows: Iterator[tuple]) -> Iterator[tuple]:
            searches = build_searches(block.value, window)
            for *row, _, spans, items in rows:
                words = words_of(row[at].encode() if row[at] else None)
                spans, items = list(spans), set(items)
                for one in searches:
                    for start, holders in one.find(words):
                        items |= holders
                        if spans and spans[-1][0] <= start <= spans[-1][1]:
                            spans[-1] = [spans[-1][0], max(spans[-1][1], start + one.length)]
                        else:
                            spans.append([start, start + one.length])
                yield *row, len(words), spans, sorted(items)
        return search

    block: list[tuple[str, bytes]] = []
    blocks = []
    source = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")),
                              F.col("text").cast("binary")).where("text is not null")
    for item_id, text in source.toLocalIterator():
        block.append((item_id, bytes(text)))
        if len(block) == BLOCK_ITEMS:
            blocks.append(block)
            block = []
    for block in [*blocks, block]:
        found = map_rows(found, search_with(docs.sparkSession.sparkContext.broadcast(block)), schema)
    return found


def _covered_words(spans):
    """Number of words under the union of spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(F.array_sort(spans), start, lambda acc, s: F.struct(
        F.greatest(acc["end"], s[1]).alias("end"),
        (acc["n"] + F.greatest(F.lit(0), s[1] - F.greatest(acc["end"], s[0]))).alias("n")))["n"]


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words under benchmark passages and the items found, per document."""
    found = find_benchmark_text(docs.select("doc_id", "text"), benchmark)
    n_hit = _covered_words(F.col("hit_spans")).cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents in which no benchmark passage occurs."""
    return filter_with(docs, {"n_words", "hit_spans", "items"},
                       lambda df: find_benchmark_text(df, benchmark).where(F.size("hit_spans") == 0))
