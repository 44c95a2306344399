"""Hard negatives for contrastive training: rows of other labels that score close to an anchor's positives.

Anchors in blocks meet all rows in shards. Their whole-number components are
multiplied several rows at a time: the components of several candidates, shifted
so that none is negative, lie side by side in the fields of one wide number.
Multiplying that number by an anchor's component multiplies every field, and the
fields are wide enough for the whole sum, so the exact scores can be read off.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored
from clickpulse.llm.vectors import usable

POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these percentages of its positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90

#: Rows in a shard, anchors in a block, and anchors scored at once.
SHARD = 8192
BLOCK = 4096
AT_ONCE = 256

#: A double holds every whole number of so many bits.
EXACT_BITS = 53
#: Candidates in one number where even one field is wider than that; Python's own numbers have no limit.
FIELDS_OF_LONG_NUMBERS = 8

FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def whole_steps(vector: Column, steps: int = 256) -> Column:
    """The components in ``steps`` per unit, rounded down; null for vectors that are null, empty or not finite throughout."""
    return F.when(usable(vector), F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of every row of ``anchors`` with every row of ``candidates``, exactly."""
    low_anchor, low_candidate = anchors.min(), candidates.min()
    raised, shifted = anchors - low_anchor, candidates - low_candidate
    most = int(raised.sum(axis=1).max()) * int(shifted.max())
    width = max(1, most.bit_length())
    fields, kind = EXACT_BITS // width, np.float64
    if not fields:
        fields, kind = FIELDS_OF_LONG_NUMBERS, object
    groups = -(-len(candidates) // fields)
    shifted = np.pad(shifted, ((0, groups * fields - len(candidates)), (0, 0))).reshape(groups, fields, -1).astype(kind)
    wide = sum(shifted[:, field] * kind_power(kind, field * width) for field in range(fields))
    products = raised.astype(kind) @ wide.T
    if kind is not object:
        products = products.astype(np.int64)
    parts = np.stack([(products >> field * width) & (1 << width) - 1 for field in range(fields)], axis=2)
    scores = parts.reshape(len(anchors), -1)[:, :len(candidates)].astype(np.int64)
    return scores + low_candidate * raised.sum(axis=1)[:, None] + low_anchor * candidates.sum(axis=1)


def kind_power(kind: type, bits: int) -> float | int:
    return 1 << bits if kind is object else float(1 << bits)


def _meetings(anchors: DataFrame, rows: DataFrame, columns: list[str]) -> tuple:
    """Blocks of ``anchors`` and shards of ``rows``, grouped so that each block meets each shard of equal vector length."""
    blocks, shards = (-(-table.count() // size) or 1 for table, size in ((anchors, BLOCK), (rows, SHARD)))

    def dealt(table: DataFrame, own: str, parts: int, other: str, others: int, kept: list[str]):
        return table.select(*kept, F.size("weights").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other)) \
            .groupBy("size", "block", "shard")

    return (dealt(anchors, "block", blocks, "shard", shards, ["vec_id", "label", "weights", *columns]),
            dealt(rows, "shard", shards, "block", blocks, ["vec_id", "label", "weights"]))


def _scored(asked: pd.DataFrame, held: pd.DataFrame):
    """Each anchor with its scores against the rows, which come in the order of their ids."""
    candidates = np.stack(held["weights"].to_numpy()).astype(np.int64)
    for start in range(0, len(asked), AT_ONCE):
        some = asked.iloc[start:start + AT_ONCE]
        yield from zip(some.itertuples(index=False), packed_products(np.stack(some["weights"].to_numpy()).astype(np.int64), candidates))


def _positives(k: int):
    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            held = held.sort_values("vec_id", ignore_index=True)
            ids, labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
            for anchor, scores in _scored(asked, held):
                same = np.flatnonzero((labels == anchor.label) & (ids != anchor.vec_id))
                best = same[np.argsort(-scores[same], kind="stable")[:k]]
                found += zip([anchor.vec_id] * len(best), ids[best], scores[best])
        return pd.DataFrame(found, columns=["anchor_id", "vec_id", "score"], dtype="int64")
    return search


def _negatives(k: int, least: int, most: int):
    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            held = held.sort_values("vec_id", ignore_index=True)
            ids, labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
            for anchor, scores in _scored(asked, held):
                others = np.flatnonzero(labels != anchor.label)
                others = others[np.argsort(-scores[others], kind="stable")]
                falling = 100 * scores[others]
                for positive in anchor.positives:
                    start = np.searchsorted(-falling, -most * positive["score"])
                    best = others[start:start + k][falling[start:start + k] >= least * positive["score"]]
                    found += [(anchor.vec_id, positive["vec_id"], positive["score"], ids[n], scores[n]) for n in best]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "vec_id", "score"], dtype="int64")
    return search


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """For each anchor and positive, the best rows of other labels whose scores lie in the positive's range.

    Both tables have vec_id, label and weights (whole numbers). A score is the
    inner product with the anchor; higher ones come first, then smaller ids. An
    anchor's positives are its first ``positives`` other rows of the same label.
    Negatives score between ``least_percent`` and ``most_percent`` of their
    positive, so a positive below zero has none. Returns anchor_id, positive_id,
    rank (from 1), negative_id, positive_score and negative_score. Rows with a
    null in one of the columns take no part, repeated rows count once, and only
    vectors of equal length meet.
    """
    rows, anchors = (stored(table.select("vec_id", "label", "weights").dropna().distinct(), "weights") for table in (rows, anchors))
    asked, held = _meetings(anchors, rows, [])
    near = asked.cogroup(held).applyInPandas(_positives(positives), "anchor_id long, vec_id long, score long")
    chosen = (_first(near, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")))
    asked, held = _meetings(stored(anchors.join(chosen, "vec_id"), "positives"), rows, ["positives"])
    far = asked.cogroup(held).applyInPandas(_negatives(negatives, least_percent, most_percent), FOUND)
    return _first(far, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
