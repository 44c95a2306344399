"""A toxicity classifier over character n-grams, trained on labelled documents.

Which n-grams a text holds are its features. Each is scaled by its naive Bayes
log-count ratio, how much likelier toxic documents hold it than others, and a
logistic regression weighs the scaled features. N-grams that are rare or as
likely in both classes have a ratio of about 0 and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.ngrams import chance, ngram_buckets
from clickpulse.llm.storage import stored
from clickpulse.tables import read_table

SIZES = (4, 5, 6)
BITS = 20
#: Labelled documents of each class that training reads, about; a hash of the id chooses them.
DOCUMENTS_PER_CLASS = 5_000
#: A feature is held by so many training documents at least, and its ratio is so far from 0.
LEAST_DOCUMENTS = 8
LEAST_RATIO = 1.5


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each bucket, 0 where it is no feature, and a bias."""

    weights: np.ndarray
    bias: float

    def __post_init__(self):
        object.__setattr__(self, "features", self.weights != 0)

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; a null text counts as empty."""
        held = held_features(text, self.features)
        return float(1 / (1 + np.exp(-self.bias - self.weights[held].sum())))


def held_features(text: str | None, features: np.ndarray) -> np.ndarray:
    """The buckets marked in ``features`` that hold an n-gram of the text, each once."""
    found = [buckets[features[buckets]] for buckets in ngram_buckets(text or "", SIZES, BITS)]
    return np.unique(np.concatenate(found)) if found else np.empty(0, dtype=np.uint32)


def train_toxicity_model(docs: DataFrame, labels: DataFrame,
                         documents_per_class: int = DOCUMENTS_PER_CLASS) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) covers.

    Labels that are null are passed over. With one class alone, or none,
    every text gets about the share of toxic labels as its score.
    """
    spark = docs.sparkSession
    known = labels.where("toxic in (0, 1)")
    totals = {row["toxic"]: row["n"] for row in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    weights, prior = np.zeros(1 << BITS), np.log((toxic + 0.5) / (clean + 1.0))
    if not toxic or not clean:
        return ToxicityModel(weights, prior)
    share = F.when(F.col("toxic") == 1, documents_per_class / toxic).otherwise(documents_per_class / clean)
    # The sample's size is bounded, so it can go to every task.
    chosen = F.broadcast(known.where(chance("doc_id") < share).select("doc_id", F.col("toxic").cast("int")))
    sample = stored(docs.join(chosen, "doc_id").select("text", "toxic").where("text is not null"), "labelled")

    ratio, n = log_count_ratios(sample)
    features = spark.sparkContext.broadcast(ratio != 0)

    def hold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"],
                                "held": [held_features(text, features.value).astype("int32")
                                         for text in batch["text"]]})

    rows = sample.mapInPandas(hold, "toxic int, held array<int>").toPandas()
    if not len(rows):
        return ToxicityModel(weights, prior)
    weights, bias = fit_logistic(list(rows["held"]), rows["toxic"].to_numpy(), ratio)
    # The sample holds more toxic documents than the corpus does.
    return ToxicityModel(weights, bias + prior - np.log((n[1] + 0.5) / (n[0] + 0.5)))


def log_count_ratios(sample: DataFrame) -> tuple[np.ndarray, tuple[int, int]]:
    """Per bucket, the log of how much likelier toxic texts hold it; and the texts of each class.

    Every partition adds up its own counts, and at most one row per bucket
    reaches the driver.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every = np.ones(1 << BITS, dtype=bool)
        counts = np.zeros((2, (1 << BITS) + 1), dtype=np.int64)  # the last place counts texts
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                counts[toxic, held_features(text, every)] += 1
                counts[toxic, -1] += 1
        bucket = np.flatnonzero(counts.sum(axis=0))
        yield pd.DataFrame({"bucket": bucket, "clean": counts[0, bucket], "toxic": counts[1, bucket]})

    summed = (sample.mapInPandas(count, "bucket long, clean long, toxic long")
              .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .where(F.col("clean") + F.col("toxic") >= LEAST_DOCUMENTS).toPandas())
    texts = summed[summed["bucket"] == 1 << BITS]
    n = (int(texts["clean"].sum()), int(texts["toxic"].sum()))
    held = summed[summed["bucket"] < 1 << BITS]
    ratio = np.zeros(1 << BITS)
    values = np.log((held["toxic"] + 1) / (n[1] + 2)) - np.log((held["clean"] + 1) / (n[0] + 2))
    ratio[held["bucket"]] = np.where(np.abs(values) >= LEAST_RATIO, values, 0)
    return ratio, n


def fit_logistic(held: list[np.ndarray], toxic: np.ndarray, ratio: np.ndarray,
                 rounds: int = 1000, penalty: float = 1e-5) -> tuple[np.ndarray, float]:
    """Logistic regression on the ratios of the features that each text holds, by gradient descent with momentum."""
    row = np.repeat(np.arange(len(held)), [len(one) for one in held])
    used, column = np.unique(np.concatenate(held).astype(np.int64), return_inverse=True)
    value = ratio[used][column]
    weight, bias, push, push_bias = np.zeros(len(used)), 0.0, np.zeros(len(used)), 0.0
    # Steps no longer than the curvature of the loss allows.
    step = 4 / (1 + np.bincount(row, value * value, len(held)).mean())
    for _ in range(rounds):
        score = bias + np.bincount(row, value * weight[column], len(held))
        error = 1 / (1 + np.exp(-np.clip(score, -500, 500))) - toxic
        push = 0.9 * push - step * (np.bincount(column, value * error[row], len(used)) / len(held) + penalty * weight)
        push_bias = 0.9 * push_bias - step * error.mean()
        weight, bias = weight + push, bias + push_bias
    weights = np.zeros(len(ratio))
    weights[used] = weight * ratio[used]
    return weights, bias


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str) -> DataFrame:
    """``docs`` with the score of each row's whole text in the new column ``name``."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        here = ToxicityModel(*shared.value)
        return pd.Series([here.score(text) for text in texts], dtype=float)

    return docs.withColumn(name, score("text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of a folder: doc_id, held_out, score and predicted (1 from a score of 0.5).

    A fifth of the documents, by a checksum of their id, is held out of
    training, to measure the model on.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity_model(docs, read_table(spark, folder, "labels").where(~held_out))
    return with_toxicity(docs, model, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
