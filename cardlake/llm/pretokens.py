"""Split texts into pre-tokens for byte-level vocabularies, many texts at once.

The rules are those of byte-level vocabularies: a run of letters, of digits or of other
signs takes the one space before it along, English contractions stand alone, and the last
white space before a run stays apart from the white space ahead of it.  Instead of matching
a pattern at each position, all boundaries of a block of texts come from array comparisons.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd

from cardlake.llm.known_ids import HASHED_CHARS, word_keys

OTHER, LETTER, NUMBER, SPACE, MARK, UNKNOWN = range(6)
BLOCK_CHARS = 2_000_000
# Lone surrogates never occur in texts: the first ends a text, the next ones stand for special tokens.
END, SPECIAL = 0xD800, 0xD801
# The characters with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# A single space between printable ASCII characters always starts a pre-token.
SAFE_CUT = re.compile("(?<=[!-~]) (?=[!-~])")


class Vocabulary:
    """Merges, special tokens and character classes of a byte-level file of the tokenizers library."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        splitter = spec["pre_tokenizer"] or {}
        if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError(f"{tokenizer_file} is not a plain byte-level vocabulary")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError(f"{tokenizer_file} has special tokens that depend on their neighbours")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special_ids = [t["id"] for t in spec["added_tokens"]]
        self.specials = {t["content"]: chr(SPECIAL + i) for i, t in enumerate(spec["added_tokens"])}
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) or "(?!)")

        ids = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right, made = (np.array(x, dtype=np.int64) for x in zip(*((ids[a], ids[b], ids[a + b]) for a, b in pairs)))
        self.width = max(ids.values()) + 1
        keys = left * self.width + right
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks, self.merged = keys[order], order.astype(np.int32), made.astype(np.int32)
        # Printable bytes are written as themselves, others as characters from 256 on, in byte order.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        written = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}
        self.byte_ids = np.array([ids[written[b]] for b in range(256)], dtype=np.int32)
        self.byte_signs = np.array([ord(written[b]) for b in range(256)], dtype="<u2")

        kinds = {"L": LETTER, "N": NUMBER}
        self.classes = np.array([UNKNOWN if (c := unicodedata.category(chr(i))) == "Cn" else kinds.get(c[0], OTHER)
                                 for i in range(0x110000)], dtype=np.uint8)
        self.classes[WHITE_SPACE] = SPACE
        self.classes[END:0xE000] = MARK

    def classes_of(self, codes: np.ndarray) -> np.ndarray:
        """Class of each code point; the library decides about those that Python does not know yet."""
        found = self.classes[codes]
        if (found == UNKNOWN).any():
            for code in np.unique(codes[found == UNKNOWN]).tolist():
                joins = [len(self.tokenizer.pre_tokenizer.pre_tokenize_str(c + chr(code))) == 1 for c in "a1"]
                self.classes[code] = LETTER if joins[0] else NUMBER if joins[1] else OTHER
            found = self.classes[codes]
        return found

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; pairs that never merge get the number of merges."""
        keys = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], len(self.merged)).astype(np.int32)


@lru_cache(1)
def load_vocabulary(tokenizer_file: str) -> Vocabulary:
    """The vocabulary of a file, kept while the worker process lives."""
    return Vocabulary(tokenizer_file)


@dataclass
class Pretokens:
    """Pre-tokens of a block of texts; equal ones share a ``kind``."""
    text: np.ndarray  # number of the text each pre-token is from
    kind: np.ndarray  # kind of each pre-token
    keys: np.ndarray  # for each kind, its key
    lasting: np.ndarray  # for each kind, whether it has the same key in other blocks
    special: np.ndarray  # for each kind, the number of its special token, or -1
    data: bytes  # UTF-8 of all texts
    starts: np.ndarray  # first byte of an example of each kind
    ends: np.ndarray


def _starts(codes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """True where a pre-token starts.  ``codes`` begins and ends with a mark."""
    n = len(codes)
    start = np.ones(n, dtype=bool)
    start[1:] = (classes[1:] != classes[:-1]) | (classes[1:] == MARK)
    space = classes == SPACE
    # The last white space before a run starts a pre-token; if it is a space, the run belongs to it.
    before_run = np.flatnonzero(space[:-1] & (classes[1:] != SPACE) & (classes[1:] != MARK))
    start[before_run] = True
    start[before_run[codes[before_run] == 32] + 1] = False
    # Contractions: an apostrophe that starts a pre-token, with the letters s, t, m, d, re, ve or ll.
    quote = np.flatnonzero(start & (codes == 39))
    if len(quote):
        one, two = codes[quote + 1], codes[np.minimum(quote + 2, n - 1)]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.isin(one * 256 + np.minimum(two, 255), [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])
        start[quote[short | long] + 1] = False
        after = np.concatenate([quote[short] + 2, quote[long] + 3])
        # What follows starts anew, unless it is a run that belongs to a space: that one starts by itself.
        start[after] = True
    return start


def split(texts: list[str], vocabulary: Vocabulary) -> Pretokens:
    """Pre-tokens of texts in which special tokens are marks already (see ``blocks``)."""
    joined = chr(END) + chr(END).join(texts) + chr(END)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    classes = vocabulary.classes_of(codes)
    starts = np.flatnonzero(_starts(codes, classes))
    sizes = np.diff(starts, append=len(codes))
    width = (1 + (codes >= 0x80).astype(np.int8) + (codes >= 0x800) + (codes >= 0x10000)).astype(np.int64)
    first_byte = np.cumsum(width) - width

    sums = word_keys(codes, starts, sizes)
    text = np.cumsum(codes[starts] == END) - 1
    real = codes[starts] != END
    starts, sizes, text, sums = starts[real], sizes[real], text[real], sums[real]
    kind, _ = pd.factorize(sums)
    example = np.flatnonzero(np.diff(np.maximum.accumulate(kind), prepend=-1)) if len(kind) else kind
    at, last = starts[example], starts[example] + sizes[example] - 1
    special = np.where(classes[at] == MARK, codes[at].astype(np.int64) - SPECIAL, -1)
    return Pretokens(text, kind, sums[example], sizes[example] <= HASHED_CHARS, special, joined.encode("utf-8", "surrogatepass"),
                     first_byte[at], first_byte[last] + width[last])


def cut_texts(texts: Iterable[str], most_chars: int) -> Iterator[tuple[list[int], list[str]]]:
    """Blocks of about ``most_chars``: numbers of texts and their parts.

    Long texts are cut in front of a single space between words, so only one without any such
    place can be larger than a block.
    """
    numbers, parts, held = [], [], 0
    for number, text in enumerate(texts):
        start = 0
        while start < len(text) or not text:
            cut = SAFE_CUT.search(text, start + most_chars) if len(text) - start > most_chars else None
            end = cut.start() if cut else len(text)
            numbers.append(number)
            parts.append(text[start:end])
            held += end - start
            start = end
            if held >= most_chars:
                yield numbers, parts
                numbers, parts, held = [], [], 0
            if not text:
                break
    if numbers:
        yield numbers, parts


def blocks(texts: Iterable[str], vocabulary: Vocabulary) -> Iterator[tuple[list[int], list[str]]]:
    """Blocks of bounded size as ``cut_texts`` gives them, with special tokens as marks."""
    def marked(text: str) -> str:
        if any(s in text for s in vocabulary.specials):
            return vocabulary.special_pattern.sub(lambda m: vocabulary.specials[m[0]], text)
        return text

    return cut_texts(map(marked, texts), BLOCK_CHARS)
