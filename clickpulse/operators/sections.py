"""The section tree: ancestors of every section and click roll-ups.

Ancestry is resolved by iterative joins, one level per round, each round a
join of the current chain ends with the parent table.  Chains stop at a
null parent, at a parent that does not exist, or before a section that is
already in the chain (a cycle).  Rounds are bounded by the depth of the
tree, and the lineage is cut with a reliable checkpoint every few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CHECKPOINT_EVERY = 4


def section_ancestry(sections: DataFrame) -> DataFrame:
    """``section_id, ancestor_id, depth, root_id``: each section with itself and all ancestors."""
    parents = sections.select("section_id", "parent_id").where(F.col("section_id").isNotNull())
    existing = parents.select(F.col("section_id").alias("parent_id")).distinct()
    # Only edges to an existing parent can extend a chain.
    edges = parents.join(existing, "parent_id").select(
        F.col("section_id").alias("ancestor_id"), F.col("parent_id").alias("next_id"))

    chains = parents.select("section_id", F.col("section_id").alias("ancestor_id"),
                            F.lit(0).alias("depth"), F.array("section_id").alias("_seen"))
    result = chains
    frontier = chains
    depth = 0
    while True:
        depth += 1
        step = (frontier.join(edges, "ancestor_id")
                .where(~F.array_contains(F.col("_seen"), F.col("next_id")))
                .select("section_id", F.col("next_id").alias("ancestor_id"),
                        F.lit(depth).alias("depth"),
                        F.array_append(F.col("_seen"), F.col("next_id")).alias("_seen")))
        if depth % _CHECKPOINT_EVERY == 0:
            step = step.checkpoint(eager=True)
        if step.isEmpty():
            break
        result = result.unionByName(step)
        frontier = step
        if depth % _CHECKPOINT_EVERY == 0:
            result = result.checkpoint(eager=True)
    roots = (result.groupBy("section_id")
             .agg(F.max_by("ancestor_id", "depth").alias("root_id")))
    return (result.join(roots, "section_id")
            .select(F.col("section_id").cast("int"), F.col("ancestor_id").cast("int"),
                    F.col("depth").cast("int"), F.col("root_id").cast("int")))


def section_rollup(direct: DataFrame, sections: DataFrame, ancestry: DataFrame) -> DataFrame:
    """Own and subtree clicks per section.

    ``direct`` has ``section_id, direct_clicks`` for sections with clicks.
    Totals sum the direct clicks of every section over its ancestors
    (itself at depth 0 included).
    """
    totals = (ancestry.join(direct, "section_id")
              .groupBy(F.col("ancestor_id").alias("section_id"))
              .agg(F.sum("direct_clicks").alias("total_clicks")))
    return (sections.select("section_id", "section_name")
            .join(direct, "section_id", "left")
            .join(totals, "section_id", "left")
            .select("section_id", "section_name",
                    F.coalesce("direct_clicks", F.lit(0)).cast("bigint").alias("direct_clicks"),
                    F.coalesce("total_clicks", F.lit(0)).cast("bigint").alias("total_clicks")))
