"""Both encoders give the ids of their libraries, in little memory, whatever they remember."""

import os
import random
import tracemalloc

import pytest

from cardlake.llm import known_ids, pieces, pretokens, token_files

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made up to meet special tokens, runs of spaces, rare characters and words too long to be remembered.
PARTS = ["<|endoftext|>", " ", "  ", "\n", "▁", "a", "the", " house", "é", "日本", "😀", "'ll", "12", "ab" * 140, "ba" * 140]


def made_up_texts():
    choose = random.Random(3)
    return ["", " ", *("".join(choose.choices(PARTS, k=choose.randint(1, 12))) for _ in range(1500)), ""]


@pytest.fixture(params=[5, 1_500_000])
def remembered(request, monkeypatch):
    monkeypatch.setattr(known_ids, "KNOWN_WORDS", request.param)


def test_byte_level_ids(remembered):
    from tokenizers import Tokenizer

    texts, encoder = made_up_texts(), token_files.TextEncoder(BYTES)
    expected = [e.ids for e in Tokenizer.from_file(BYTES).encode_batch(texts, add_special_tokens=False)]
    found = [ids.tolist() for at in range(0, len(texts), 100) for ids in encoder.encode(texts[at:at + 100])]
    assert found == expected


@pytest.mark.parametrize("block", [50, 500_000])
def test_piece_ids(remembered, monkeypatch, block):
    from sentencepiece import SentencePieceProcessor

    monkeypatch.setattr(pieces, "BLOCK_CHARS", block)
    model = SentencePieceProcessor(model_file=PIECES)
    texts, encoder = [*made_up_texts(), "some words " * 30], pieces.PieceEncoder(model)
    found = [ids.tolist() for at in range(0, len(texts), 100) for ids in encoder.encode(texts[at:at + 100])]
    assert found == [model.encode(text) for text in texts]


@pytest.mark.parametrize("load", [lambda: token_files.TextEncoder(BYTES), lambda: pieces.load_encoder(PIECES)])
def test_memory_for_each_word(load):
    pretokens.load_vocabulary(BYTES)
    encoder = load()
    encoder.encode([" ".join(map(str, range(10_000)))])
    tracemalloc.start()
    try:
        encoder.encode([" ".join(map(str, range(100_000, 150_000)))])
        assert tracemalloc.get_traced_memory()[0] < 50_000 * 100
    finally:
        tracemalloc.stop()
