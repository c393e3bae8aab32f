"""Count the tokens of texts without building their ids.

Each different pre-token of a block is a sequence of a ragged array of symbols, bytes at
first.  In every round each sequence merges its pair of lowest rank, wherever that pair
occurs in it; sequences without a pair to merge leave.  The symbols that survive are the
tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.arrow import map_rows
from cardlake.llm.pretokens import BLOCK_CHARS, Vocabulary, blocks, load_vocabulary, split

MAX_TOKENS = 1024
BATCH_TEXTS = 10_000


def count_symbols(symbols: np.ndarray, sizes: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Symbols left of each sequence when no pair merges any more.  No sequence is empty."""
    never = len(vocabulary.merged)
    counts = sizes.copy()
    sequence = np.arange(len(sizes))
    owner = np.repeat(sequence, sizes)
    ranks = np.full(len(symbols), never, dtype=np.int32)
    inner = np.flatnonzero(owner[:-1] == owner[1:])
    ranks[inner] = vocabulary.ranks_of(symbols[inner], symbols[inner + 1])
    while len(symbols):
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        least = np.minimum.reduceat(ranks, starts)
        sizes = np.diff(starts, append=len(owner))
        going = np.repeat(least < never, sizes)
        if not going.all():
            symbols, owner, ranks = symbols[going], owner[going], ranks[going]
            sizes, least = sizes[least < never], least[least < never]
        hits = np.flatnonzero(ranks == np.repeat(least, sizes))
        # In a run of overlapping pairs, such as aaaa, every second one merges.
        order = np.arange(len(hits))
        run_start = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) != 1, order, 0))
        hits = hits[(order - run_start) % 2 == 0]
        symbols[hits] = vocabulary.merged[ranks[hits]]
        np.subtract.at(counts, owner[hits], 1)
        stays = np.ones(len(symbols), dtype=bool)
        stays[hits + 1] = False
        hits = (np.cumsum(stays) - 1)[hits]
        symbols, owner, ranks = symbols[stays], owner[stays], ranks[stays]
        # Only pairs with a new symbol have a new rank.
        changed = np.zeros(len(symbols) + 1, dtype=bool)
        changed[hits] = changed[hits - 1] = True
        changed[-1] = False
        changed = np.flatnonzero(changed)
        ranks[changed] = never
        inner = changed[changed + 1 < len(owner)]
        inner = inner[owner[inner] == owner[inner + 1]]
        ranks[inner] = vocabulary.ranks_of(symbols[inner], symbols[inner + 1])
    return counts


def token_counts(texts: list[str], vocabulary: Vocabulary) -> np.ndarray:
    """Number of tokens of each text."""
    total = np.zeros(len(texts), dtype=np.int64)
    for numbers, parts in blocks(texts, vocabulary):
        found = split(parts, vocabulary)
        counts = np.ones(len(found.special), dtype=np.int64)
        plain = np.flatnonzero(found.special < 0)
        if len(plain):
            starts, sizes = found.starts[plain], (found.ends - found.starts)[plain]
            at = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
            data = np.frombuffer(found.data, dtype=np.uint8)
            counts[plain] = count_symbols(vocabulary.byte_ids[data[at]], sizes, vocabulary)
        in_parts = np.bincount(found.text, weights=counts[found.kind], minlength=len(parts))
        np.add.at(total, numbers, in_parts.astype(np.int64))
    return total


def count_tokens(docs: DataFrame, tokenizer_file: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to each row (columns of these names are replaced).

    ``n_tokens`` is what the tokenizers library gives for the whole text without added special
    tokens; special tokens written in a text count as one.  Null texts count as empty and have
    no tokens.  ``tokenizer_file`` is a byte-level vocabulary that exists on every executor.
    """
    docs = docs.drop("n_bytes", "n_tokens", "over_limit")

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        vocabulary = load_vocabulary(tokenizer_file)
        held: list[tuple] = []

        def counted() -> Iterator[tuple]:
            for row, n in zip(held, token_counts([row[at] or "" for row in held], vocabulary).tolist()):
                yield *row, n

        chars = 0
        for row in rows:
            held.append(row)
            chars += len(row[at] or "")
            if len(held) == BATCH_TEXTS or chars >= BLOCK_CHARS:
                yield from counted()
                held, chars = [], 0
        yield from counted()

    at = docs.columns.index("text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_rows(docs, count, f"{fields}, n_tokens long").select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > max_tokens).alias("over_limit"))
