"""Spelling variants equal those found by comparing all words."""

import random
from collections import Counter

from cardlake.llm import spelling


def is_near(a, b):
    """One inserted, deleted or replaced character."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def plain_variants(words):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 7 and n >= 2}
    near = {w: [x for x in counts if is_near(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants(spark):
    # Made-up words over few letters, so that many are near; some repeat one bigram.
    choose = random.Random(11)
    words = ["aaaaaaa", "aaaaaaaa", "abababab", "ababababa", "ééééééé", "short", None]
    words += ["".join(choose.choices("abé", k=choose.randint(6, 9))) for _ in range(150)]
    words = [w for w in words for _ in range(choose.choice([1, 2, 3, 40]))]
    # Each of these is ten times as frequent as the one before and one edit away from it.
    words += ["written"] * 2 + ["writtne"] * 2 + ["writtens"] * 20 + ["writtenss"] * 200
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(3)
    found = {tuple(r) for r in spelling.group_variants(df).collect()}
    assert found == plain_variants(words)
    assert ("written", "writtens", "writtenss", 2, 1, 20) in found


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string")).collect() == []


def test_words_of_texts(spark):
    df = spark.createDataFrame([(1, "Naïve-Writers wrote 7 LETTERS\nÉLÈVES"), (2, None), (3, "")], "doc_id long, text string")
    found = [tuple(r) for r in spelling.words_of(df, 6).orderBy("word").collect()]
    assert found == [(1, "letters"), (1, "writers"), (1, "ÉlÈves")]
