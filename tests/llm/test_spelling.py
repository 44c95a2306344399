"""Spelling variants against comparing all words with each other. The words are made up for the test."""

import random
from collections import Counter

from pyspark.sql import functions as F

from clickpulse.llm import spelling


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    return a != b and (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
                       or len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b))))


def made_words():
    rng = random.Random(5)
    stems = ["".join(rng.choices("aeétßn", k=rng.randint(4, 7))) for _ in range(60)]
    words = []
    for stem in stems:
        at = rng.randrange(len(stem))
        for word in (stem, stem[:at] + stem[at + 1:], stem[:at] + "x" + stem[at:], stem[:at] + "é" + stem[at + 1:]):
            words += [word] * rng.choice([1, 2, 3, 4, 8, 16, 33])
    return words + ["q" * 3000] * 4 + ["q" * 2999 + "r"] * 9 + ["tiesa"] * 3 + ["tiesb"] * 8 + ["tiesc"] * 8


def test_variants_equal_comparing_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "LISTED_AT_ONCE", 5000)
    words = made_words()
    n = {word: count for word, count in Counter(words).items() if len(word) >= 5 and count >= 3}
    near = {word: [other for other in n if one_edit(word, other)] for word in n}
    form = {word: min(others, key=lambda other: (-n[other], other)) for word, others in near.items() if others}
    form = {word: other for word, other in form.items() if n[other] >= 2 * n[word]}

    def root(word):
        return root(form[word]) if word in form else word

    table = spark.createDataFrame([(word, 1) for word in words] + [(None, 1)], "word string, near int")
    got = {tuple(row) for row in spelling.spelling_variants(table).collect()}
    assert got == {(word, form.get(word), root(word), n[word], len(near[word]), n.get(form.get(word))) for word in n}
    assert form["tiesa"] == "tiesb" and any(form.get(other) for other in form.values())
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_long_chains_reach_their_end(spark):
    forms = spark.createDataFrame([(f"w{n}", f"w{n + 1}") for n in range(21)], "word string, form string")
    assert {tuple(row) for row in spelling.last_forms(forms).collect()} == {(f"w{n}", "w21") for n in range(21)}


def test_words_of_texts(make_docs):
    docs = make_docs([(1, "It's ÉTÉ, Été_x 3Ab", None, None), (2, None, None, None), (3, " 42 ", None, None)])
    assert [tuple(row) for row in spelling.words_of(docs).collect()] == [
        (1, word) for word in ("it", "s", "ÉtÉ", "Été", "x", "ab")]
    assert spelling.words_of(docs).where(F.col("word").isNull()).isEmpty()
