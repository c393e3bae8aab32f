"""Compare the corpus operators with plain versions on small built rows."""

import os
from pathlib import Path

import brute
import numpy as np
import pyarrow as pa
import pytest

from cardlake.llm import chat, language, leakage, licenses, lines, near_duplicates, outliers, pieces, repeats, token_files

SENTENCE = " ".join(f"word{i}" for i in range(60))
# Made up for the tests: copies, repeated lines, odd white space, nulls and very short texts.
TEXTS = [
    None, "", " \n\t ", "one", "two words", SENTENCE, SENTENCE.upper(), SENTENCE + " more",
    SENTENCE.replace("word30", "other"), "A shared line here\nunique one\n  a SHARED line here \n\nshort\nshort",
    "a shared line here", "é" * 9 + "\n" + "é" * 10, "é" * 10 + "\n" + "é" * 9, "ab" * 300, "x" * 250,
    "before " + SENTENCE[50:300] + " after", "  many   spaces ▁▁ and \x00 日本 😀 ", "<s> </s> <0x41> #*$%&|<>[]",
]
DOCS = [(i * 3, text) for i, text in enumerate(TEXTS)]
ITEMS = [("b", " ".join(f"Word{i}" for i in range(20, 35))), ("a", "two, words!"), ("c", None), ("d", "...")]


@pytest.fixture(scope="module", params=["rows", "empty"])
def table(request, spark):
    """Documents with a column whose name clashes with a result, and the same without rows."""
    rows = DOCS if request.param == "rows" else []
    df = spark.createDataFrame([(d, t, "en", None, 1) for d, t in rows],
                               "doc_id long, text string, lang string, source string, n_words long")
    return df.repartition(3), rows


def rows_of(df, columns=None):
    return {tuple(r)[:columns] for r in df.collect()}


def test_near_duplicates(table):
    df, rows = table
    assert rows_of(near_duplicates.near_duplicate_groups(df)) == brute.near_duplicates(rows)


def test_statistics(table):
    df, rows = table
    assert rows_of(outliers.reject_outliers(df.drop("n_words")), 7) == brute.statistics(rows)


def test_repeated_passages(table):
    df, rows = table
    assert rows_of(repeats.passage_digests(df)) == brute.repeated_passages(rows)


def test_repeated_passages_at_any_place(spark):
    # Made-up documents of pieces that start, end and overlap at random places, some of them periodic.
    random = np.random.default_rng(5)
    passages = ["".join(map(chr, random.integers(97, 123, 400))) for _ in range(6)] + ["abcdefg" * 60, "xy" * 200]
    rows = []
    for i in range(120):
        cuts = [(passages[k], *sorted(random.integers(0, 400, 2))) for k in random.integers(0, 8, 5)]
        rows.append((i, "".join(p[a:b] + chr(random.integers(97, 123)) * int(random.integers(0, 3)) for p, a, b in cuts)))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert rows_of(repeats.passage_digests(df)) == brute.repeated_passages(rows)


def test_repeated_lines(table):
    df, rows = table
    assert rows_of(lines.line_digests(df)) == brute.repeated_lines(rows)


def test_unique_lines_are_spread(spark, monkeypatch):
    monkeypatch.setattr(lines, "SHARD_ROWS", 100)
    rows = spark.range(4000).selectExpr("id as doc_id", "id as h", "0L as shard")
    index = spark.createDataFrame([(0, "arrays")], "shard long, prints string")
    probes, copies = lines._spread_probes(rows, index)
    sizes = {(r.shard, r.copy): r["count"] for r in probes.groupBy("shard", "copy").count().collect()}
    assert sum(sizes.values()) == 4000 and max(sizes.values()) < 300
    assert {(r.shard, r.copy) for r in copies.collect()} == set(sizes)


def test_lines_of_similar_hash_stay():
    repeated = 5 << 32
    index = lines._index_shard(pa.table({"shard": [0], "h": [repeated], "n": [2], "first": [1]}))
    probes = pa.table({"doc_id": range(2, 102), "h": range(repeated, repeated + 100)})
    assert lines._probe_shard(probes, index).to_pylist() == [{"doc_id": 2, "h": repeated}]


def test_contamination(table, spark):
    df, rows = table
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    assert rows_of(leakage.contamination_report(df, items)) == brute.contamination(rows, ITEMS)


def test_pieces(table):
    df, rows = table
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert rows_of(pieces.piece_digests(df, model)) == brute.pieces(rows, model)


def test_token_files(table):
    df, rows = table
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert rows_of(token_files.token_file_digests(df, tokenizer)) == brute.token_files(rows, tokenizer)


def test_simple8b_round_trip():
    random = np.random.default_rng(1)
    wide = random.integers(0, 2**63, 40, dtype=np.uint64) * np.uint64(2)
    for ids in ([], [0] * 130, [2**60 - 1], wide, random.integers(0, 60_000, 5000), [0, 2**64 - 1, 1, 2**60, 5]):
        ids = np.array(ids, dtype=np.uint64)
        assert (token_files.unpack(token_files.pack(ids), len(ids)) == ids).all()


def test_conversations(spark):
    # Made-up turns with template markers, escapes, equal neighbouring roles and nulls.
    turns = [(1, 0, "user", "<|end|> \\<\\|next|> <|"), (1, 1, "assistant", "<"), (1, 2, "assistant", "|text|>\n"),
             (1, 2, "assistant", "|text|>\n"), (2, 5, None, None), (2, 6, "assistant", None), (3, None, "<|role|>", "")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    expected = brute.conversations([(c, t if t is not None else -1, r, x) for c, t, r, x in turns])
    assert rows_of(chat.conversation_digests(df), 5) == expected


def test_languages(spark):
    # Made-up training texts in two languages.
    english, german = "the house and the garden of the king ", "das haus und der garten von dem könig "
    rows = [(i, (english if i % 2 else german) * 3, "en" if i % 2 else "de") for i in range(40)]
    rows += [(100, None, "en"), (101, "123 !?", "de"), (102, "the king", None), (None, "der garten", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.held_out_languages(df).collect()}
    assert all(found[i].lang_pred == ("en" if i % 2 else "de") for i in range(40))
    assert [found[i].lang_pred for i in (100, 101, 102, None)] == ["und", "und", "en", "de"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.keep_known_languages(df).count() == 42


def test_unlabelled_languages(spark):
    # Made-up texts, none of them labelled.
    rows = [(1, "the king", None), (2, "123 !?", None), (3, None, None), (4, "дом", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert rows_of(language.keep_known_languages(df)) == {rows[0], rows[3]}


def test_filters_keep_clashing_columns(spark):
    # Made-up documents with columns named like those the filters add for themselves.
    rows = [(1, "the king\na line of two documents", "en", 7, 0.5, 9), (2, "garden\na line of two documents", "en", 8, 0.6, 9)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int, score double, n_lines int")
    items = spark.createDataFrame([("a", "garden")], "item_id string, text string")
    assert rows_of(language.keep_known_languages(df)) == set(rows)
    assert rows_of(leakage.drop_contaminated(df, items)) == {rows[0]}
    assert rows_of(lines.without_repeated_lines(df)) == {rows[0], (2, "garden", *rows[1][2:])}


def test_outliers(spark):
    random = np.random.default_rng(2)
    # Numbers of varied length as words, so that hardly any three-word window repeats.
    texts = [" ".join(str(10 ** n + n * i) for i, n in enumerate(random.integers(2, 9, 120))) for _ in range(200)]
    rows = [(i, t, "en", "s") for i, t in enumerate(texts)]
    rows.append((999, " ".join("#" * n for n in random.integers(20, 90, 120)), "en", "s"))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    rejected = {r.doc_id for r in outliers.reject_outliers(df).collect() if not r.kept and not r.base_failed}
    assert rejected == {999}


def test_outliers_of_small_groups(spark):
    random = np.random.default_rng(3)
    texts = [" ".join(str(10 ** n + n * i) for i, n in enumerate(random.integers(2, 9, 120))) for _ in range(120)]
    # Forty sources of two documents in one language, and forty languages of one document.
    rows = [(i, t, "en" if i < 80 else f"l{i}", f"s{i // 2}") for i, t in enumerate(texts)]
    symbols = " ".join("#" * n for n in random.integers(20, 90, 120))
    rows += [(998, symbols, "en", "s0"), (999, symbols, "rare", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = outliers.reject_outliers(df).collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if not r.kept and not r.base_failed} == {998, 999}


def test_one_more_document_changes_no_verdict(spark):
    random = np.random.default_rng(4)
    texts = [" ".join(str(10 ** n + n * i) for i, n in enumerate(random.integers(2, 9, 120))) for _ in range(160)]
    symbols = " ".join("#" * n for n in random.integers(20, 90, 120))
    # A source of 49 to 51 documents, one of them odd, beside a larger one.
    verdicts = []
    for size in (49, 50, 51):
        rows = [(i, t, "en", "small" if i < size - 1 else "large") for i, t in enumerate(texts)]
        df = spark.createDataFrame([*rows, (999, symbols, "en", "small")], "doc_id long, text string, lang string, source string")
        verdicts.append({r.doc_id for r in outliers.reject_outliers(df).collect() if not r.kept and not r.base_failed})
    assert verdicts == [{999}] * 3


def test_licenses(spark):
    filler = " ".join(f"filler{i}" for i in range(50))
    rows = [(i, f"{' '.join(filler.split()[:i])} {text}. {filler}") for i, text in enumerate(licenses.NOTICES.values())]
    df = spark.createDataFrame([*rows, (50, filler), (51, None), (52, "")], "doc_id long, text string")
    found = {(r.doc_id, r.license_id) for r in licenses.find_licenses(df, licenses.notices(spark)).collect()}
    assert found == set(enumerate(licenses.NOTICES))


def test_license_wordings(spark):
    # Made-up notices, and the full texts.
    texts = {
        "Licensed under the MIT License": {"MIT"},
        "This text is available under the Creative Commons Attribution-ShareAlike 4.0 International License": {"CC-BY-SA-4.0"},
        "Shared under CC BY 4.0": {"CC-BY-4.0"},
        "subject to the terms of the Mozilla Public License, v. 2.0": {"MPL-2.0"},
        "under the GNU Affero General Public License v3.0": {"AGPL-3.0"},
        "This work is licensed under the GNU General Public License, version 2": {"GPL-2.0"},
        "Licensed under the MIT License. Licensed under the Apache License, Version 2.0": {"MIT", "Apache-2.0"},
    }
    folder = Path(licenses.__file__).with_name("license_texts")
    texts |= {f.read_text(): {f.stem} for f in folder.iterdir()}
    df = spark.createDataFrame([(i, f"Some words first. {t}. More words.") for i, t in enumerate(texts)],
                               "doc_id long, text string")
    found = {i: set() for i in range(len(texts))}
    for row in licenses.find_licenses(df, licenses.notices(spark)).collect():
        found[row.doc_id].add(row.license_id)
    assert found == dict(enumerate(texts.values()))
