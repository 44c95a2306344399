"""Groups of spelling variants: words one edit apart, each led to the spelling that is clearly more frequent.

Comparing all words is out of the question, and so is listing every word one
edit away from each, as any letter could stand anywhere. Letters are therefore
first reduced to a few symbols, which leaves few enough reduced words one edit
away to list them all. Where one of them is the reduced form of another word of
the vocabulary, the two words themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.storage import shuffle_partitions, stored

#: Words are runs of Latin letters.
WORD = "[A-Za-zÀ-ÿ]+"

LEAST_LENGTH = 5
LEAST_COUNT = 3
#: A word's form is at least so many times as frequent.
CLEARLY = 2
#: Symbols that letters are reduced to. More make longer lists and fewer chance meetings.
SYMBOLS = 6
#: Reduced words listed at once; bounds the memory of long words.
LISTED_AT_ONCE = 1 << 20

#: Reduced words are known by a polynomial in this base, modulo 2^64, of which an edit changes few terms.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def words_of(docs: DataFrame) -> DataFrame:
    """One row per word of each text of ``docs`` (doc_id, text): doc_id and ``word``, with A-Z as a-z.

    Null and empty texts have no words.
    """
    found = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    capitals = "".join(map(chr, range(65, 91)))
    return found.withColumn("word", F.when(F.col("word").rlike("[A-Z]"), F.translate("word", capitals, capitals.lower()))
                            .otherwise(F.col("word")))


def reduced(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols (1 to SYMBOLS) of words of equal length, a row per word, and the sums of their terms up to each place."""
    letters = np.array(words).view(np.uint32).reshape(len(words), -1).astype(np.uint64)
    symbols = (letters * np.uint64(_BASE) >> np.uint64(40)) % np.uint64(SYMBOLS) + np.uint64(1)
    sums = np.zeros((len(words), symbols.shape[1] + 1), dtype=np.uint64)
    np.cumsum(symbols * _powers(symbols.shape[1]), axis=1, out=sums[:, 1:])
    return symbols, sums


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, _BASE, dtype=np.uint64)))[:n]


def neighbourhoods(words: list[str]) -> Iterator[np.ndarray]:
    """Keys of all reduced words at most one edit away from each of ``words``, which have equal length.

    Comes in slices of places, with a row per word in each.
    """
    symbols, sums = reduced(words)
    length, whole = symbols.shape[1], sums[:, -1:]
    powers, every = _powers(length + 1), np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    step = max(1, LISTED_AT_ONCE // (len(words) * (2 * SYMBOLS + 1)))
    for start in range(0, length + 1, step):
        at = slice(start, min(start + step, length))
        deleted = sums[:, at] + (whole - sums[:, 1:][:, at]) * np.uint64(_INVERSE)
        replaced = whole[:, :, None] + (every - symbols[:, at, None]) * powers[at, None]
        gap = slice(start, start + step)
        inserted = sums[:, gap, None] + every * powers[gap, None] + ((whole - sums[:, gap]) * np.uint64(_BASE))[:, :, None]
        yield np.concatenate([part.reshape(len(words), -1) for part in (deleted, replaced, inserted)], axis=1).view(np.int64)


def _by_length(words: pd.Series) -> Iterator[list[str]]:
    """Words of equal length, as many at once as one slice of their neighbourhoods allows."""
    for length, group in words.groupby(words.str.len()):
        most = max(1, LISTED_AT_ONCE // ((2 * SYMBOLS + 1) * (length + 1)))
        for start in range(0, len(group), most):
            yield group.iloc[start:start + most].tolist()


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words of ``vocabulary`` (word, n; each word once) that one edit parts, from both sides.

    Returns word, near and near_n. An edit inserts, deletes or replaces one code point.
    """
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n = batch.set_index("word")["n"]
            for words in _by_length(batch["word"]):
                yield pd.DataFrame({"key": reduced(words)[1][:, -1].view(np.int64), "near": words, "near_n": n[words].to_numpy()})

    def edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for words in _by_length(batch["word"]):
                for listed in neighbourhoods(words):
                    yield pd.DataFrame({"word": words, "keys": list(listed)})

    known = stored(vocabulary.select("word", "n").mapInPandas(keys, "key long, near string, near_n long"), "reduced")
    listed = (vocabulary.select("word").repartition(shuffle_partitions(vocabulary), "word").mapInPandas(edits, "word string, keys array<long>")
              .select("word", F.explode(F.array_distinct("keys")).alias("key")))
    # The lists are long and the vocabulary is short: hashing a part of it spares sorting its part of the lists.
    return (listed.join(known.hint("shuffle_hash"), "key").where(F.levenshtein("word", "near", 1) == 1)
            .select("word", "near", "near_n").distinct())


def spelling_variants(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                      clearly: int = CLEARLY) -> DataFrame:
    """Spelling variants among ``words`` (word; a row per occurrence, other columns play no part).

    Words of ``least_length`` code points that occur ``least_count`` times take
    part. A word's ``form`` is the most frequent word one edit away (the first in
    code-point order, if several are), provided it occurs ``clearly`` times as
    often; ``root`` is where following forms ends. Returns word, form, root, n,
    n_near (words one edit away) and form_n. Null words count for nothing.
    """
    counted = (words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= least_count))
    vocabulary = stored(counted, "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("word")))
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    clear = F.coalesce(-F.col("best.minus_n") >= clearly * F.col("n"), F.lit(False))
    formed = stored(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(clear, F.col("best.word")).alias("form"), F.when(clear, -F.col("best.minus_n")).alias("form_n")), "forms")
    roots = last_forms(formed.where("form IS NOT NULL").select("word", "form"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of ``forms`` (word, form).

    Each turn leads every word as far again as it has come, so even long chains
    take few turns. Chains must not be closed; here frequencies rise along them.
    """
    led = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not led.where("moved").isEmpty():
        further = led.select(F.col("word").alias("root"), F.col("root").alias("further"))
        led = stored(led.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
    return led.select("word", "root")
