"""The page catalog as a changing table: change capture merge, history and as-of lookups.

Changes are applied in ``change_id`` order whatever their arrival order;
redelivered changes (same ``change_id``) apply once; ``op`` is compared
ignoring case.  ``insert`` sets path, section and title (nulls included) and
makes the page exist; ``update`` sets the non-null fields of an existing
page; ``delete`` removes it.

Applying changes in order needs no loop.  A page exists if the insert or
delete with its highest change id is an insert, and each field then has the
value with the highest change id among inserts and updates that set it: an
insert sets every field, so what came before it can't win, and what came after
it changed an existing page.  As an aggregate this gives the state after all
changes; over a window in order of change time it gives the state at any time,
also where change times and change ids disagree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIELDS = ("path", "section_id", "title")
_BASE_ID = -1  # sequence number of the snapshot row, before every change


def _events(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Snapshot rows (as inserts at sequence -1) and deduplicated changes."""
    base = snapshot.select(
        "page_id", F.lit(_BASE_ID).cast("bigint").alias("seq"), F.lit("insert").alias("op"),
        *FIELDS, F.lit(None).cast("timestamp").alias("change_ts"))
    deduped = changes.dropDuplicates(["change_id"]).select(
        "page_id", F.col("change_id").alias("seq"), F.lower("op").alias("op"), *FIELDS, "change_ts")
    return base.unionByName(deduped.where(F.col("op").isin("insert", "update", "delete")))


def _last_reset() -> Column:
    """The last insert or delete of the aggregated events; a page exists after an insert."""
    return F.max_by("op", F.when(F.col("op") != "update", F.col("seq")))


def _latest(field: str) -> Column:
    """A field's value (in a struct, since it may be null) after the aggregated events."""
    sets = (F.col("op") == "insert") | ((F.col("op") == "update") & F.col(field).isNotNull())
    return F.max_by(F.struct(F.col(field).alias("value")), F.when(sets, F.col("seq")))


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalog after all changes: ``page_id, path, section_id, title, last_change_id``.

    Idempotent: applying the same change log again (or with changes
    delivered twice) gives the same table.
    """
    states = _events(snapshot, changes).groupBy("page_id").agg(
        _last_reset().alias("reset"), *[_latest(field).alias(field) for field in FIELDS], F.max("seq").alias("last"))
    return states.where("reset = 'insert'").select(
        "page_id", *[F.col(f"{field}.value").alias(field) for field in FIELDS],
        F.when(F.col("last") > _BASE_ID, F.col("last")).alias("last_change_id"))


def catalog_versions(snapshot: DataFrame, changes: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Each page's history: ``page_id, version``, the ``fields``, ``valid_from`` and ``valid_to``.

    The state at time t applies exactly the changes with ``change_ts <= t``.
    One row per longest span in which a page exists with the same ``fields``,
    numbered from 1; changes that alter none of them start no version.
    ``valid_from`` is null for what holds since the snapshot, ``valid_to`` for
    what still holds.
    """
    by_time = Window.partitionBy("page_id").orderBy("change_ts")  # events of one time see each other
    states = _events(snapshot, changes).select(
        "page_id", "change_ts", _last_reset().over(by_time).alias("reset"),
        *[_latest(field).over(by_time).alias(field) for field in fields])
    state = F.when(F.col("reset") == "insert", F.struct(*[F.col(f"{field}.value").alias(field) for field in fields]))
    started = (states.select("page_id", "change_ts", state.alias("state"))
               .withColumn("before", F.lag("state").over(by_time)).where(~F.col("state").eqNullSafe(F.col("before"))))
    return (started.withColumn("valid_to", F.lead("change_ts").over(by_time)).where(F.col("state").isNotNull())
            .select("page_id", F.row_number().over(by_time).alias("version"), "state.*",
                    F.col("change_ts").alias("valid_from"), "valid_to"))


def path_owners(versions: DataFrame) -> DataFrame:
    """For each path, which page owns it when: ``path, page_id, section_id, valid_from, valid_to``.

    When several existing pages share a path, the greatest page id wins.
    Intervals are cut at every change time of the path, so each (path,
    instant) has exactly one row and a click joins to at most one owner.
    """
    bounds = (versions.select("path", F.col("valid_from").alias("t"))
              .union(versions.select("path", F.col("valid_to").alias("t")))
              .where(F.col("t").isNotNull()).distinct())
    ordered = Window.partitionBy("path").orderBy("t")
    pieces = bounds.select("path", F.col("t").alias("piece_from"),
                           F.lead("t").over(ordered).alias("piece_to"))
    first_piece = bounds.groupBy("path").agg(F.min("t").alias("piece_to")).select(
        "path", F.lit(None).cast("timestamp").alias("piece_from"), "piece_to")
    pieces = pieces.unionByName(first_piece)
    all_time = (versions.select("path").distinct()
                .join(bounds.select("path").distinct(), "path", "left_anti")
                .select("path", F.lit(None).cast("timestamp").alias("piece_from"),
                        F.lit(None).cast("timestamp").alias("piece_to")))
    pieces = pieces.unionByName(all_time)
    covers = (
        (F.col("valid_from").isNull() | (F.col("piece_from").isNotNull()
                                         & (F.col("valid_from") <= F.col("piece_from"))))
        & (F.col("valid_to").isNull() | (F.col("piece_to").isNotNull()
                                         & (F.col("piece_to") <= F.col("valid_to"))))
    )
    candidates = pieces.join(versions, "path").where(covers)
    best = F.max(F.struct("page_id", "section_id"))
    return (candidates.groupBy("path", "piece_from", "piece_to").agg(best.alias("_b"))
            .select("path", F.col("_b.page_id").alias("page_id"),
                    F.col("_b.section_id").alias("section_id"),
                    F.col("piece_from").alias("valid_from"), F.col("piece_to").alias("valid_to")))


def asof_lookup(clicks: DataFrame, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Each click with the page that owned its path at the click's event time.

    The join is an equi-join on path with a time-range condition; Spark
    broadcasts the owner timeline where its size allows, and clicks then stay
    where they are.
    """
    # Both tables are catalog-sized and used more than once.
    versions = catalog_versions(snapshot, changes, ("path", "section_id")).checkpoint(eager=True)
    owners = path_owners(versions).withColumnRenamed("path", "page")
    owners = owners.checkpoint(eager=True)
    in_range = ((owners["valid_from"].isNull() | (clicks["event_ts"] >= owners["valid_from"]))
                & (owners["valid_to"].isNull() | (clicks["event_ts"] < owners["valid_to"])))
    joined = clicks.join(owners, (clicks["page"] == owners["page"]) & in_range, "left")
    return joined.select(clicks["src_partition"], clicks["src_offset"], clicks["page"],
                         owners["page_id"], owners["section_id"])
