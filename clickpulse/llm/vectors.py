"""Near-duplicate embeddings and exact nearest neighbours, compared in tiles with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.components import connected_components
from clickpulse.llm.storage import stored
from clickpulse.tables import read_table

LEAST_COSINE = 0.93
#: Distinct vectors in one tile; a task compares two tiles.
TILE = 8192
#: Vectors of each side that are compared at once.
BLOCK = 1024
#: Shares of the dimensions after which a comparison may stop.
STOPS = (0.25, 0.5)
#: Room for rounding where a bound decides.
SLACK = 1e-9

#: Search: neighbours to return, vectors in a shard, queries in a block, integer steps per unit.
NEIGHBOURS = 5
SHARD = 8192
QUERIES = 4096
STEPS = 256


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and all its components are finite numbers."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~broken, F.lit(False))


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Per vector length, the axes along which the unit vectors of ``vectors`` (embedding) vary, widest first.

    Partitions add up their products; one row per matrix cell reaches the driver.
    """
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, group in batch["embedding"].groupby(batch["embedding"].map(len)):
                unit = unit_vectors(group)
                sums[size] = sums.get(size, 0) + unit.T @ unit
        for size, cells in sums.items():
            yield pd.DataFrame({"size": size, "cell": np.arange(size * size), "value": cells.ravel()})

    cells = (vectors.select("embedding").mapInPandas(products, "size int, cell int, value double")
             .groupBy("size", "cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell"))
    return {size: np.linalg.eigh(group["value"].to_numpy().reshape(size, size))[1][:, ::-1]
            for size, group in cells.groupby("size")}


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very small numbers would vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def linked(a: np.ndarray, b: np.ndarray, turned_a: np.ndarray, turned_b: np.ndarray,
           least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``a``, rows of ``b``, and which of their pairs have a cosine of at least ``least``.

    The turned copies run along the principal axes. What the dimensions not yet
    added up can still contribute is at most the product of their norms; rows
    that can't reach the threshold with any partner drop out at each stop.
    """
    rows, columns = np.arange(len(a)), np.arange(len(b))
    for stop in STOPS:
        at = int(stop * a.shape[1])
        left, right = turned_a[rows], turned_b[columns]
        most = left[:, :at] @ right[:, :at].T
        most += np.linalg.norm(left[:, at:], axis=1)[:, None] * np.linalg.norm(right[:, at:], axis=1)
        able = most >= least - SLACK
        rows, columns = rows[able.any(axis=1)], columns[able.any(axis=0)]
        if not len(rows):
            break
    return rows, columns, a[rows] @ b[columns].T >= least


def spread(group: np.ndarray, rows: np.ndarray, columns: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Merge the groups (numbered by their smallest member) that linked rows and columns belong to."""
    while True:
        lowest = np.arange(len(group))
        met = np.where(links, group[columns], len(group)).min(axis=1)
        np.minimum.at(lowest, group[rows], met.clip(max=group[rows]))
        met = np.where(links, lowest[group[rows]][:, None], len(group)).min(axis=0)
        np.minimum.at(lowest, group[columns], met.clip(max=group[columns]))
        merged = lowest[lowest[group]]
        if (merged == group).all():
            return group
        group = merged


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``vectors`` (vec_id, embedding, label and others) with ``n_links`` and ``component``.

    Vectors of one label and length link when their cosine reaches ``least``.
    ``n_links`` counts the other rows linked directly, ``component`` is the
    smallest vec_id that links can reach. Rows that link with nothing (no label;
    a null, zero or broken vector) stand alone. Equal vectors are compared once,
    as one.
    """
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + F.abs(x.cast("double")))
    able = vectors.where(F.col("label").isNotNull() & usable(F.col("embedding"))).where(squares > 0)
    distinct = stored(able.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"),
                                                             F.count(F.lit(1)).alias("n")), "vectors")
    axes = vectors.sparkSession.sparkContext.broadcast(principal_axes(distinct))

    # Deal each label's vectors to tiles, and send a tile to every task that compares it.
    tiles = stored(distinct.groupBy("label", F.size("embedding").alias("size"))
                   .agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles")), "tiles")
    dealt = (distinct.withColumn("size", F.size("embedding")).join(tiles, ["label", "size"])
             .withColumn("tile", F.pmod(F.xxhash64("first"), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))))
    pairs = dealt.groupBy("label", "size", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values("first", ignore_index=True)
        unit = unit_vectors(pair["embedding"])
        turned = unit @ axes.value[unit.shape[1]]
        tile, n = pair["tile"].to_numpy(), pair["n"].to_numpy()
        within = (pair["tile"] == pair["other"]).all()
        sides = [np.flatnonzero(tile == tile.min()), np.flatnonzero((tile != tile.min()) | within)]
        links, group = np.zeros(len(pair), dtype=np.int64), np.arange(len(pair))
        for i in range(0, len(sides[0]), BLOCK):
            for j in range(i if within else 0, len(sides[1]), BLOCK):
                a, b = sides[0][i:i + BLOCK], sides[1][j:j + BLOCK]
                rows, columns, found = linked(unit[a], unit[b], turned[a], turned[b], least)
                if within and i == j:
                    found &= a[rows][:, None] != b[columns]
                if found.any():
                    links[a[rows]] += found @ n[b[columns]]
                    if not (within and i == j):
                        links[b[columns]] += n[a[rows]] @ found
                    group = spread(group, a[rows], b[columns], found)
        return pd.DataFrame({"first": pair["first"], "links": links, "root": pair["first"].to_numpy()[group]})

    compared = stored(pairs.applyInPandas(compare, "first long, links long, root long"), "compared")
    components = connected_components(compared.select(F.col("first").alias("a"), F.col("root").alias("b")))
    groups = (distinct.join(compared.groupBy("first").agg(F.sum("links").alias("links")), "first")
              .join(components.withColumnRenamed("node", "first"), "first", "left")
              .select(F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
                      (F.col("links") + F.col("n") - 1).alias("_links"),
                      F.coalesce("component", "first").alias("_component")))
    same = (vectors["label"] == groups["_label"]) & (vectors["embedding"] == groups["_embedding"])
    return vectors.join(groups, same, "left").select(
        *[vectors[column] for column in vectors.columns], F.coalesce("_links", F.lit(0)).alias("n_links"),
        F.coalesce("_component", vectors["vec_id"]).alias("component"))


def top_scores(query: np.ndarray, own: np.ndarray, postings: np.ndarray, ids: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and inner products of the ``k`` best vectors of a shard for one query, by MaxScore.

    ``postings`` has a row of weights per term; ``ids`` rise, so that the first
    of equal scores wins; ``own`` marks what the query must not find. A term adds
    at most its bound to a score. The vectors go by in blocks. Once ``k`` are
    known, the terms with the highest bounds are essential, up to where the rest
    alone can't beat the worst of the ``k``. Essential terms are added up for a
    whole block, the others only for vectors that can still compete.
    """
    bounds = np.maximum(query * postings.max(axis=1), query * postings.min(axis=1))
    order = np.argsort(-bounds, kind="stable")
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)  # what terms from the n-th on can add
    best, score = np.empty(0, dtype=np.int64), np.empty(0)
    for start in range(0, postings.shape[1], BLOCK):
        able = start + np.flatnonzero(~own[start:start + BLOCK])
        worst = score[-1] if len(best) == k else -np.inf
        essential = int(np.argmax(rest < worst)) if (rest < worst).any() else len(order)
        sums = query[order[:essential]] @ postings[order[:essential]][:, able]
        for n in range(essential, len(order)):
            compete = sums + rest[n] > worst
            able, sums = able[compete], sums[compete]
            if not len(able):
                break
            sums = sums + query[order[n]] * postings[order[n], able]
        best, score = np.append(best, able), np.append(score, sums)
        first = np.lexsort((ids[best], -score))[:k]
        best, score = best[first], score[first]
    return best, score


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` highest inner products of each query with the other vectors, exactly.

    Both tables have vec_id and weights (whole numbers). Returns query_id, rank
    (from 1), vec_id and score; equal scores rank by vec_id. A query doesn't find
    rows of its own id, meets vectors of its own length alone, and gets fewer rows
    if there are fewer. Rows that repeat count once. Queries in blocks meet the
    vectors in shards, and each task returns ``k`` rows per query.
    """
    shards, blocks = (-(-table.count() // size) or 1 for table, size in ((vectors, SHARD), (queries, QUERIES)))

    def dealt(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (table.select("vec_id", "weights").distinct()
                .select("*", F.size("weights").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other)))

    keys = ["size", "shard", "block"]
    asked = dealt(queries, "block", blocks, "shard", shards).groupBy(*keys)
    held = dealt(vectors, "shard", shards, "block", blocks).groupBy(*keys)

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            held = held.sort_values("vec_id", ignore_index=True)
            ids = held["vec_id"].to_numpy()
            postings = np.ascontiguousarray(np.stack(held["weights"].to_numpy()).astype(np.float64).T)
            for query_id, weights in zip(asked["vec_id"], asked["weights"]):
                best, score = top_scores(np.asarray(weights, dtype=np.float64), ids == query_id, postings, ids, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": score.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    shard_best = asked.cogroup(held).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (shard_best.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings of a folder: vec_id, n_links, component_id and kept."""
    found = near_duplicate_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"),
                        (F.col("vec_id") == F.col("component")).alias("kept"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every 50th embedding, by inner product of 1/256 steps."""
    able = read_table(spark, folder, "embeddings").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS))
    vectors = stored(able.select("vec_id", weights.alias("weights")), "weights")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
