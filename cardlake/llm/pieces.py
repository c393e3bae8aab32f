"""Encode text with a merge-type SentencePiece vocabulary, and decode it again.

Every prefix of a word has exactly one encoding, so one last piece.  The table of last
pieces is filled from left to right: an automaton lists the pieces that end at a
position, and the right one is the one that merging would also leave next to the last
piece of the prefix before it.  Walking the table backwards gives the ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.arrow import map_rows
from cardlake.llm.known_ids import HASHED_CHARS, KnownIds, ids_of_words, word_keys
from cardlake.llm.pretokens import cut_texts

SPACE = "▁"
CACHED_PAIRS = 200_000
BLOCK_CHARS = 500_000
BLOCK_DOCS = 1000


class PieceEncoder:
    """Ids of a merge-type vocabulary whose pieces have spaces only in front."""

    def __init__(self, model):
        self.model = model
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        normal = [i for i in range(len(self.pieces))
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {self.pieces[i]: i for i in normal}
        self.scores = {self.pieces[i]: model.get_score(i) for i in normal}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.stands = lru_cache(None)(self._stands)
        self.compatible = lru_cache(CACHED_PAIRS)(self._compatible)
        self.known = KnownIds()

    def merge(self, text: str) -> list[str]:
        """Merge characters pair by pair, best score first, leftmost on ties."""
        parts = list(text)
        while len(parts) > 1:
            score, i = max(((self.scores.get(parts[i] + parts[i + 1], float("-inf")), -i)
                            for i in range(len(parts) - 1)))
            if score == float("-inf"):
                break
            parts[-i:2 - i] = [parts[-i] + parts[1 - i]]
        return parts

    def _stands(self, piece: str) -> bool:
        """Whether merging its characters gives this piece; asked of pieces and single characters only."""
        return self.merge(piece) == [piece]

    def _compatible(self, left: str, right: str) -> bool:
        return left + right not in self.ids and self.merge(left + right) == [left, right]

    def encode_word(self, word: str) -> tuple[int, ...]:
        if word in self.ids and self.stands(word):
            return (self.ids[word],)
        ending: list[list[str]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):
            ending[end].append(piece)
        last: list[str] = []
        for end, found in enumerate(ending):
            for piece in found or [word[end]]:
                start = end + 1 - len(piece)
                if self.compatible(last[start - 1], piece) if start else self.stands(piece):
                    last.append(piece)
                    break
            else:
                raise ValueError(f"no piece ends the prefix {word[:end + 1]!r}")
        ids, end = [], len(word)
        while end:
            piece = last[end - 1]
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.byte_ids[b] for b in reversed(piece.encode())]
            end -= len(piece)
        return tuple(reversed(ids))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts; characters outside the vocabulary become byte pieces.

        A word is a run of spaces with the characters behind it.  No piece reaches from one word
        into the next, so each different word is encoded once.
        """
        ids: list[list[np.ndarray]] = [[] for _ in texts]
        for numbers, parts in cut_texts((" " + text if text else "" for text in texts), BLOCK_CHARS):
            joined = "".join(parts).replace(" ", SPACE)
            codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
            part_sizes = np.array([len(part) for part in parts])
            ends = np.cumsum(part_sizes)
            space = codes == ord(SPACE)
            start = space.copy()
            start[1:] &= ~space[:-1]
            start[(ends - part_sizes)[part_sizes > 0]] = True
            starts = np.flatnonzero(start)
            in_parts = np.zeros(len(parts), dtype=np.int64)
            all_ids = np.zeros(0, dtype=np.int32)
            if len(starts):
                sizes = np.diff(starts, append=len(codes))
                kind, keys = pd.factorize(word_keys(codes, starts, sizes))
                example = np.flatnonzero(np.diff(np.maximum.accumulate(kind), prepend=-1))
                first, last = starts[example], starts[example] + sizes[example]

                def encode_new(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                    found = [self.encode_word(joined[a:b]) for a, b in zip(first[new].tolist(), last[new].tolist())]
                    return np.array([i for word in found for i in word], dtype=np.int32), np.array([len(w) for w in found])

                known = self.known.look_up(keys, sizes[example] <= HASHED_CHARS, encode_new)
                all_ids, lengths = ids_of_words(kind, *known)
                np.add.at(in_parts, np.searchsorted(ends, starts, side="right"), lengths)
            for number, part in zip(numbers, np.split(all_ids, np.cumsum(in_parts)[:-1])):
                ids[number].append(part)
        return [np.concatenate(parts) for parts in ids]


@lru_cache(1)
def load_encoder(model_file: str) -> PieceEncoder:
    """The encoder of a file, kept with its caches while the worker process lives."""
    from sentencepiece import SentencePieceProcessor

    return PieceEncoder(SentencePieceProcessor(model_file=model_file))


def encode_pieces(docs: DataFrame, model_file: str, decode: bool = True) -> DataFrame:
    """Add ``ids`` and ``decoded`` to each document (columns of these names are replaced).

    Without ``decode``, ids are not turned back into text and ``decoded`` is null.
    Null texts count as empty and have no ids.  ``model_file`` must exist on every
    executor.
    """
    docs = docs.drop("ids", "decoded")
    at = docs.columns.index("text")

    def encode(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = load_encoder(model_file)
        held: list[tuple] = []

        def encoded() -> Iterator[tuple]:
            for row, ids in zip(held, encoder.encode([row[at] or "" for row in held])):
                yield *row, ids, (encoder.model.decode(ids.tolist()) if len(ids) else "") if decode else None

        chars = 0
        for row in rows:
            held.append(row)
            chars += len(row[at] or "")
            if len(held) == BLOCK_DOCS or chars >= BLOCK_CHARS:
                yield from encoded()
                held, chars = [], 0
        yield from encoded()

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_rows(docs, encode, f"{fields}, ids array<int>, decoded string")


def piece_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Number of ids and SHA-256 digests of ids and decoded text, per document."""
    encoded = encode_pieces(docs.select("doc_id", "text"), model_file)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
