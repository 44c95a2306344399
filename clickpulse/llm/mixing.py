"""Mixing sources to target weights.

The words of each source are added up, the sources' targets follow from their
weights, and a document is then taken floor(rate) times and once more with a
probability equal to the rate's fraction, where the rate is target over size.
The draw is a hash of the document's id, so a mix repeats exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored
from clickpulse.tables import read_table

#: Weights of the sources in code-point order of their names, over and over.
WEIGHTS = (5, 2, 1)
#: Size of the mix as a share of all words, and the most that a source may repeat.
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0
#: Draws tried per source. A few long documents can throw a small source off
#: its target; the draw that comes nearest is kept.
DRAWS = 32

_SOURCE = pa.schema([("_source", pa.string()), ("_source_size", pa.int64()), ("_target", pa.float64())])


def word_count(text: Column) -> Column:
    """Words parted by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS,
                   total_share: float = TOTAL_SHARE, most_repeats: float = MOST_REPEATS) -> dict[str | None, float]:
    """Words to take of each source.

    ``total_share`` of all words is shared out by weight. No source gives more
    than ``most_repeats`` times its size; what it can't give goes to the others
    by weight, until all are within their limits. Null comes last in the order.
    """
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    rest, open_weight = total_share * sum(sizes.values()), sum(weight.values())
    targets = {}
    for source in sorted(order, key=lambda source: sizes[source] / weight[source]):
        share = rest * weight[source] / open_weight if open_weight else 0.0
        targets[source] = max(0.0, min(most_repeats * sizes[source], share))
        rest -= targets[source]
        open_weight -= weight[source]
    return targets


def mix_plan(sized: DataFrame) -> DataFrame:
    """Per source of ``sized`` (doc_id, source, size): its size, target, and the draw that comes nearest.

    One row per source, the only rows that pass the driver.
    """
    spark = sized.sparkSession
    sizes = {row["source"]: row["size"] or 0
             for row in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes)
    plan = spark.createDataFrame(pa.table([list(sizes), list(sizes.values()), [targets[source] for source in sizes]],
                                          schema=_SOURCE))
    drawn = with_plan(sized, plan)
    gaps = (drawn.groupBy("_source", "_source_size", "_target")
            .agg(F.array(*[F.abs(F.sum(F.col("size") * copies(plan, F.lit(draw))) - F.first("_target"))
                           for draw in range(DRAWS)]).alias("_gaps")))
    chosen = gaps.select("_source", "_source_size", "_target",
                         (F.array_position("_gaps", F.array_min("_gaps")) - 1).cast("int").alias("_draw"))
    return spark.createDataFrame(chosen.toArrow())


def with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Join a plan to documents by source, null included."""
    return docs.join(plan, docs["source"].eqNullSafe(plan["_source"]))


def copies(plan: DataFrame, draw: Column) -> Column:
    """How often a document is taken: the whole part of its source's rate, and a draw for the rest."""
    rate = F.when(plan["_source_size"] > 0, plan["_target"] / plan["_source_size"]).otherwise(0.0)
    chance = F.pmod(F.xxhash64("doc_id", draw), F.lit(1 << 53)) / float(1 << 53)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("long")


def mix(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, source and others) with each row as often as the mix takes it.

    Texts that are null or empty weigh nothing and are drawn like the rest of
    their source; a source without any words is left out. Repeated rows are
    drawn alike. An empty table stays empty.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    plan = mix_plan(sized)
    taken = copies(plan, plan["_draw"])
    # A document is there once per copy; none gives an empty array, and no row.
    each = F.explode(F.array_repeat(F.lit(True), taken.cast("int")))
    return with_plan(docs, plan).select(*[docs[column] for column in docs.columns], each.alias("_copy")).select(
        *[F.col(f"`{column}`") for column in docs.columns])


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document of a folder.

    One row per document: doc_id, size, source_size, target (its source's) and
    taken, its words in the mix with repeats.
    """
    docs = read_table(spark, folder, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    plan = mix_plan(sized)
    return with_plan(sized, plan).select(
        "doc_id", "size", plan["_source_size"].alias("source_size"), plan["_target"].alias("target"),
        (F.col("size") * copies(plan, plan["_draw"])).alias("taken"))
