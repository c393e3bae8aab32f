"""Token counts equal those of the tokenizers library."""

import os
import random

import pytest

from cardlake.llm import pretokens, token_counts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up to meet every splitting rule: contractions, white space, scripts, digits, special tokens.
PARTS = ["'", "s", "t", "re", "ll", "ve", "m", "d", " ", "  ", "\n", "\t", "　", "\x85", "\x1c", "a", "Z", "é", "日本",
         "1", "²", "½", "!", "--", "<|endoftext|>", "<|endof", "😀", "́", "͸", "\U00013464", "aaaa", "'S", "tion"]


def library_counts(texts):
    from tokenizers import Tokenizer

    return [len(e.ids) for e in Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("block", [60, 2_000_000])
def test_random_texts(monkeypatch, block):
    monkeypatch.setattr(pretokens, "BLOCK_CHARS", block)
    choose = random.Random(12)
    texts = ["", *("".join(choose.choices(PARTS, k=choose.randint(1, 14))) for _ in range(5000)), "x" * 900, "word " * 400]
    found = token_counts.token_counts(texts, pretokens.load_vocabulary(TOKENIZER))
    assert found.tolist() == library_counts(texts)


def test_table(spark):
    texts = [None, "", "two words", "word " * 1025, "é<|endoftext|>"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, *texts])], "doc_id long, text string, n_tokens string")
    rows = token_counts.count_tokens(df, TOKENIZER).orderBy("doc_id").collect()
    expected = library_counts([t or "" for t in texts]) * 2
    assert [r.n_tokens for r in rows] == expected
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in texts] * 2
    assert [r.over_limit for r in rows] == [n > 1024 for n in expected]
    assert rows[0].asDict().keys() == {"doc_id", "text", "n_bytes", "n_tokens", "over_limit"}
    assert token_counts.count_tokens(df.limit(0), TOKENIZER).count() == 0


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        pretokens.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
