"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of a bounded number of documents of each language.
The log-probabilities form a small matrix (buckets by languages) that every task
gets; a text's score is the sum of the rows of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.ngrams import chance, ngram_buckets
from clickpulse.tables import read_table

SIZES = (1, 2, 3)
BITS = 16
#: Documents of one language that training reads, about; they are chosen by a hash of the id.
DOCUMENTS_PER_LANGUAGE = 4_000
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray
    log_probability: np.ndarray  # bucket, language

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability; ``und`` and 0 without a letter."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        score = self.log_prior.copy()
        for buckets in ngram_buckets(text, SIZES, BITS):
            score += np.bincount(buckets, minlength=1 << BITS) @ self.log_probability \
                if len(buckets) > 1 << BITS else self.log_probability[buckets].sum(axis=0)
        best = int(score.argmax())
        return self.languages[best], float(1 / np.exp(score - score[best]).sum())


def train_language_model(docs: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang); rows without text or language teach nothing.

    Languages are used as written. At most one row per language and bucket
    reaches the driver.
    """
    labelled = docs.where("lang is not null and text is not null")
    totals = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((1 << BITS, 0)))
    share = F.create_map(*[F.lit(x) for language in languages
                           for x in (language, documents_per_language / totals[language])])
    sample = labelled.where(chance("doc_id") < share[F.col("lang")]).select("text", "lang")
    number = {language: i for i, language in enumerate(languages)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((len(languages), 1 << BITS), dtype=np.int64)
        for batch in batches:
            for text, language in zip(batch["text"], batch["lang"]):
                for buckets in ngram_buckets(text, SIZES, BITS):
                    counts[number[language]] += np.bincount(buckets, minlength=1 << BITS)
        language, bucket = np.nonzero(counts)
        yield pd.DataFrame({"language": language, "bucket": bucket, "n": counts[language, bucket]})

    summed = (sample.mapInPandas(count, "language long, bucket long, n long")
              .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.ones((1 << BITS, len(languages)))  # one more of each, so that nothing is impossible
    counts[summed["bucket"], summed["language"]] += summed["n"]
    prior = np.array([totals[language] for language in languages], dtype=float)
    return LanguageModel(languages, np.log(prior / prior.sum()), np.log(counts / counts.sum(axis=0)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row of ``docs`` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.log_prior, model.log_probability))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here = LanguageModel(*shared.value)
        for batch in batches:
            found = [here.predict(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "lang_pred": [x for x, _ in found],
                                "score": [x for _, x in found]})

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInPandas(predict, "doc_id long, lang_pred string, score double"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of a folder.

    A third of the documents, by a checksum of their id, is held out of
    training (``held_out``), to measure the model on.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
