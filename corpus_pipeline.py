"""From raw documents to packed training sequences, stage by stage.

Each stage takes the stored documents that the one before it kept. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.mixing import mix
from clickpulse.llm.packing import pack_documents
from clickpulse.llm.secrets import find_secrets, redacted
from clickpulse.llm.simhash import near_duplicate_groups
from clickpulse.llm.storage import stored, tokenizer_path
from clickpulse.llm.toxicity import train_toxicity_model, with_toxicity
from clickpulse.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier trained on the folder's labels doesn't call toxic."""
    model = train_toxicity_model(docs, read_table(spark, folder, "labels"))
    return with_toxicity(docs, model, "_corpus_toxicity").where("_corpus_toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first stored document of each group of near-duplicates.

    Rows are told apart by their place in the stored table, so that repeated
    rows and documents without an id are handled like others.
    """
    placed = docs.withColumn("_corpus_row", F.monotonically_increasing_id())
    groups = near_duplicate_groups(placed.select(F.col("_corpus_row").alias("doc_id"), "text"))
    dropped = stored(groups.where("doc_id <> component").select(F.col("doc_id").alias("_corpus_row")), "dropped")
    return placed.join(dropped, "_corpus_row", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    found = find_secrets(docs, "_corpus_secrets").withColumn("text", redacted(F.col("text"), F.col("_corpus_secrets")))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.size("_corpus_secrets") > 0, F.length("text").cast("long"))
                                 .otherwise(F.col("n_chars")))
    return found.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as its source's target asks for."""
    return mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of a document in the training sequences."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to a folder's documents, storing the rows between them."""
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, folder), f"stage-{number}")
    return docs
