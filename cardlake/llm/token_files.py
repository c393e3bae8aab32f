"""Write token ids as Simple-8b words and read them back.

File format: Parquet rows, one per block of documents in ascending doc_id order, in
files that follow the same order.  ``words`` holds little-endian 64-bit words: the four
high bits select how many ids of which width the word packs.  The selector ESCAPE says
that the next word is one raw id.  ``doc_ids`` and ``sizes`` describe the documents of the
block and ``start`` is the number of ids before it in its file part.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.arrow import map_rows
from cardlake.llm.known_ids import KnownIds, ids_of_words
from cardlake.llm.pretokens import BLOCK_CHARS, Pretokens, blocks, load_vocabulary, split
from cardlake.session import work_dir

# Ids per word by selector; each id gets 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
LIMITS = (np.uint64(1) << WIDTHS.astype(np.uint64)) - np.uint64(1)  # greatest id of each selector
ESCAPE = len(COUNTS)
BLOCK_IDS = 1 << 16
BLOCK_DOCS = 10_000
PRETOKENS_AT_ONCE = 1000
BETWEEN = 255
END_ID = 0


def _word_starts(steps: np.ndarray) -> np.ndarray:
    """Places reached from 0 when each place ``i`` leads to ``i + steps[i]``, in order.

    Doubled jumps find them in a few rounds: places at even numbers of steps lead to all others.
    """
    n = len(steps)
    jumps = [np.append(np.minimum(np.arange(n) + steps, n), n)]
    while jumps[-1][0] < n:
        jumps.append(jumps[-1][jumps[-1]])
    starts = np.zeros(min(n, 1), dtype=np.int64)
    for jump in reversed(jumps):
        starts = np.stack([starts, jump[starts]], axis=1).ravel()
        starts = starts[starts < n]
    return starts


def pack(ids: np.ndarray) -> bytes:
    """Simple-8b words of unsigned 64-bit ids; the last word is filled up with zeros."""
    ids = ids.astype(np.uint64)
    n = len(ids)
    place = np.arange(n, dtype=np.int32)
    choice = np.full(n, ESCAPE)
    least = np.searchsorted(LIMITS, ids).astype(np.int8)  # the first selector each id fits
    for selector in range(len(COUNTS) - 1, -1, -1):
        # The next id that is too wide for this selector, from each place on.
        wide = np.where(least > selector, place, np.int32(n + 60))
        next_wide = np.minimum.accumulate(wide[::-1])[::-1]
        choice[next_wide - place >= COUNTS[selector]] = selector
    starts = _word_starts(np.append(COUNTS, 1)[choice])
    chosen = choice[starts]
    place = np.arange(len(starts)) + np.cumsum(chosen == ESCAPE) - (chosen == ESCAPE)
    words = np.zeros(len(starts) + int((chosen == ESCAPE).sum()), dtype="<u8")
    padded = np.concatenate([ids, np.zeros(60, dtype=np.uint64)])
    for selector in np.unique(chosen):
        mine = chosen == selector
        at, first = place[mine], starts[mine]
        if selector == ESCAPE:
            words[at], words[at + 1] = np.uint64(ESCAPE << 60), ids[first]
            continue
        packed = np.full(len(at), int(selector) << 60, dtype=np.uint64)
        for k in range(COUNTS[selector]):
            packed |= padded[first + k] << np.uint64(k * WIDTHS[selector])
        words[at] = packed
    return words.tobytes()


def unpack(data: bytes, n: int) -> np.ndarray:
    """The first ``n`` ids of packed words."""
    words = np.frombuffer(data, dtype="<u8")
    selectors = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), dtype=bool)
    if (selectors >= ESCAPE).any():  # a raw word may look like any selector
        at = 0
        while at < len(words):
            if selectors[at] == ESCAPE:
                raw[at + 1] = True
                at += 1
            at += 1
    counts = np.where(raw, 1, np.append(COUNTS, [0, 0])[selectors])
    counts[~raw & (selectors == ESCAPE)] = 0
    starts = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), dtype=np.uint64)
    ids[starts[raw]] = words[raw]
    for selector in range(len(COUNTS)):
        mine = ~raw & (selectors == selector)
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for k in range(COUNTS[selector] if mine.any() else 0):
            ids[starts[mine] + k] = (words[mine] >> np.uint64(k * WIDTHS[selector])) & mask
    return ids[:n]


class TextEncoder:
    """Ids of whole texts from the tokenizers library, which sees each different pre-token once.

    Pre-tokens are encoded one by one in any text, so their ids can be kept.  New ones go to the
    library many at a time, already written in the signs of the vocabulary.  Between them stands the
    byte 255, which no text in UTF-8 has.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.vocabulary = load_vocabulary(tokenizer_file)
        self.tokenizer = Tokenizer(self.vocabulary.tokenizer.model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.Split(chr(self.vocabulary.byte_signs[BETWEEN]), "isolated")
        self.known = KnownIds()

    def _encode_new(self, found: Pretokens, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of kinds of pre-tokens, one after another, and the number of each."""
        special = found.special[new]
        # A special token is sent as one byte, whose id is replaced.
        sizes = np.where(special < 0, found.ends[new] - found.starts[new], 1) + 1
        ends = np.cumsum(sizes)
        data = np.frombuffer(found.data, dtype=np.uint8)[
            np.arange(ends[-1]) + np.repeat(found.starts[new] - ends + sizes, sizes)]
        data[ends - 1] = BETWEEN
        signs = self.vocabulary.byte_signs[data].tobytes().decode("utf-16-le")
        cuts = ends[PRETOKENS_AT_ONCE - 1::PRETOKENS_AT_ONCE].tolist()
        encoded = self.tokenizer.encode_batch_fast(
            [signs[start:end] for start, end in zip([0, *cuts], [*cuts, len(signs)])], add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, dtype=np.int32) for e in encoded])
        between = ids == self.vocabulary.byte_ids[BETWEEN]
        ends = np.flatnonzero(between)
        ids[ends[special >= 0] - 1] = np.array(self.vocabulary.special_ids, dtype=np.int32)[special[special >= 0]]
        return ids[~between], np.diff(ends, prepend=-1) - 1

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        ids: list[list[np.ndarray]] = [[] for _ in texts]
        for numbers, parts in blocks(texts, self.vocabulary):
            found = split(parts, self.vocabulary)
            known = self.known.look_up(found.keys, found.lasting, lambda new: self._encode_new(found, new))
            all_ids, lengths = ids_of_words(found.kind, *known)
            in_parts = np.bincount(found.text, weights=lengths, minlength=len(parts)).astype(np.int64)
            for number, part in zip(numbers, np.split(all_ids, np.cumsum(in_parts)[:-1])):
                ids[number].append(part)
        return [np.concatenate(parts) for parts in ids]


@lru_cache(1)
def load_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of a file, kept with its pre-tokens while the worker process lives."""
    return TextEncoder(tokenizer_file)


def _groups(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Consecutive rows whose texts fill a block."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[1] or "")
        if chars >= BLOCK_CHARS or len(held) == BLOCK_DOCS:
            yield held
            held, chars = [], 0
    if held:
        yield held


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode whole texts, end each document with id 0 and write the files to ``path``.

    Null texts count as empty.  Documents are in ascending order of doc_id, null first;
    rows that share a doc_id are ordered by text.
    """
    def encode(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = load_encoder(tokenizer_file)
        start = 0
        for held in _groups(rows):
            encoded = encoder.encode([text or "" for _, text, _ in held])
            doc_ids, ids, total = [], [], 0
            for (doc_id, _, part), found in zip(held, encoded):
                doc_ids.append(doc_id)
                ids.append(np.append(found, np.int32(END_ID)))
                total += len(ids[-1])
                if total >= BLOCK_IDS or len(doc_ids) == BLOCK_DOCS:
                    yield part, start, doc_ids, [len(x) for x in ids], pack(np.concatenate(ids))
                    doc_ids, ids, start, total = [], [], start + total, 0
            if doc_ids:
                yield part, start, doc_ids, [len(x) for x in ids], pack(np.concatenate(ids))
                start += total

    ordered = docs.select(F.col("doc_id").cast("long"), "text") \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text") \
        .withColumn("part", F.spark_partition_id())
    map_rows(ordered, encode, "part int, start long, doc_ids array<long>, sizes array<long>, words binary") \
        .write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start, n_tokens and ids (little-endian 32-bit, binary)."""
    blocks = spark.read.schema("part int, start long, doc_ids array<long>, sizes array<long>, "
                               "words binary").parquet(path)
    # One row for each file part, however many documents there are.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate(
        "sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")).orderBy("part").collect()
    before, total = {}, 0
    for part, n in sizes:
        before[part] = total
        total += n

    def decode(rows: Iterator[tuple]) -> Iterator[tuple]:
        for part, start, doc_ids, lengths, words in rows:
            ids = unpack(words, sum(lengths)).astype("<u4")
            start += before[part]
            at = 0
            for doc_id, n in zip(doc_ids, lengths):
                yield doc_id, start + at, n, ids[at:at + n].tobytes()
                at += n

    return map_rows(blocks, decode, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write token files to the shared folder, read them back and check-sum each document."""
    path = work_dir(docs.sparkSession, "token-files")
    write_token_files(docs, tokenizer_file, path)
    return read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
