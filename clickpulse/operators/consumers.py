"""Consumer groups on the topic: positions, resume points, lag and rewinds.

The commit log holds one row per commit of a group for a partition.  A
group's position in a partition is its latest commit (greatest ``commit_ts``,
ties by the greater offset); logged-twice rows count once and rewinds count
like any other commit.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Consumer group of the click count job.
DEFAULT_GROUP = "click-counter"

#: Widths of the stretches in which messages are put in order to count them at a
#: commit: a minute of arrival, and a run of offsets.
_MINUTE = 60_000_000
_OFFSETS = 1 << 20


def group_positions(commits: DataFrame, group_id: str | None = None) -> DataFrame:
    """``group_id, msg_partition, committed_offset, last_commit_ts`` of the latest commit."""
    if group_id is not None:
        commits = commits.where(F.col("group_id") == F.lit(group_id))
    latest = F.max(F.struct("commit_ts", "committed_offset"))
    return (commits.select("group_id", "msg_partition", "commit_ts", "committed_offset")
            .groupBy("group_id", "msg_partition")
            .agg(latest.alias("_latest"))
            .select("group_id", "msg_partition",
                    F.col("_latest.committed_offset").alias("committed_offset"),
                    F.col("_latest.commit_ts").alias("last_commit_ts")))


def unconsumed_messages(topic: DataFrame, commits: DataFrame,
                        group_id: str = DEFAULT_GROUP) -> DataFrame:
    """Messages a group has not consumed yet: offset at or past its committed position.

    Partitions without a commit by the group give nothing (a new consumer
    starting at the latest offset reads nothing old).
    """
    return after_positions(topic, group_positions(commits, group_id)).select("msg_partition", "msg_offset", "log_ts")


def after_positions(topic: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or past the ``committed_offset`` of their partition; works on tables and streams.

    The positions, one per topic partition, become literal conditions. The scan
    hands these to Parquet, whose statistics let it skip the row groups that lie
    before them.
    """
    unread = [f"(msg_partition = {int(row[0])} AND msg_offset >= {int(row[1])}L)"
              for row in positions.select("msg_partition", "committed_offset").dropna().collect()]
    return topic.where(F.expr(" OR ".join(unread) or "false"))


def starting_offsets(commits: DataFrame, topic: str, group_id: str = DEFAULT_GROUP,
                     partitions: Iterable[int] = ()) -> str:
    """The Kafka source's ``startingOffsets`` JSON that resumes ``group_id`` at its positions.

    Kafka wants every partition of the topic listed: those in ``partitions``
    without a commit start at their end.  There is one row per partition, few
    enough for the driver.
    """
    rows = group_positions(commits.where(F.col("topic") == F.lit(topic)), group_id).collect()
    latest = -1  # Kafka's sign for the end of a partition
    return json.dumps({topic: {str(partition): latest for partition in partitions}
                       | {str(r["msg_partition"]): int(r["committed_offset"]) for r in rows}})


def consumer_lag(topic: DataFrame, commits: DataFrame) -> DataFrame:
    """Per (group, partition): position, log end, unread messages and time of the commit.

    The groups' positions cut a partition into a few stretches.  One pass over
    the topic counts the messages of each stretch, and a group hasn't read the
    stretches from its own position on.
    """
    positions = group_positions(commits)
    marks = positions.groupBy("msg_partition").agg(F.array_sort(F.collect_set("committed_offset")).alias("marks"))
    # One short array per partition: as many offsets as there are groups.
    stretches = (topic.select("msg_partition", "msg_offset").join(F.broadcast(marks), "msg_partition")
                 .groupBy("msg_partition", F.size(F.filter("marks", lambda mark: mark <= F.col("msg_offset"))).alias("stretch"))
                 .agg(F.count(F.lit(1)).alias("n"), F.max("msg_offset").alias("last")))
    counted = stretches.groupBy("msg_partition").agg(
        F.collect_list(F.struct("stretch", "n")).alias("stretches"), (F.max("last") + 1).alias("end_offset"))
    own = F.array_position("marks", F.col("committed_offset"))
    unread = F.aggregate(F.filter("stretches", lambda one: one["stretch"] >= F.col("own")), F.lit(0).cast("bigint"),
                         lambda total, one: total + one["n"])
    return (positions.join(marks, "msg_partition").withColumn("own", own).join(counted, "msg_partition", "left")
            .select("group_id", "msg_partition", "committed_offset", "end_offset",
                    F.coalesce(unread, F.lit(0).cast("bigint")).alias("lag_messages"), "last_commit_ts"))


def lag_at_commits(topic: DataFrame, commits: DataFrame) -> DataFrame:
    """How far each group was behind at each of its commits.

    A commit logged twice counts once.  Unread are the messages that had
    arrived and lie at or past the committed offset.  Offsets rise with the
    arrival time in a partition, so that is all that had arrived less all below
    the offset.
    """
    keys = ["group_id", "topic", "msg_partition", "commit_ts", "committed_offset"]
    arrived = _counted_upto(topic, commits.select(*keys).distinct(), F.unix_micros("log_ts"), F.unix_micros("commit_ts"),
                            _MINUTE, "arrived", "last")
    read = _counted_upto(topic, arrived, F.col("msg_offset"), F.col("committed_offset") - 1, _OFFSETS, "below", "_last")
    return read.select(*keys, (F.col("last") + 1).alias("end_offset"),
                       F.greatest(F.col("arrived") - F.col("below"), F.lit(0)).cast("bigint").alias("lag_messages"))


def _counted_upto(messages: DataFrame, points: DataFrame, at: Column, upto: Column, width: int,
                  count: str, last: str) -> DataFrame:
    """``points`` with the number of messages of their partition up to a place, and the greatest offset of those.

    Whole stretches before the point come from a small table of sums.  Only
    stretches that hold a point are put in order, each on its own.
    """
    partition = ["topic", "msg_partition"]
    none = F.lit(None)
    rows = (messages.select(*partition, at.alias("at"), "msg_offset", F.lit(1).alias("n"),
                            none.cast(points.schema).alias("point"))
            .unionByName(points.select(*partition, upto.alias("at"), none.cast("bigint").alias("msg_offset"),
                                       F.lit(0).alias("n"), F.struct(*points.columns).alias("point")))
            .withColumn("stretch", F.floor(F.col("at") / width)))
    stretch = [*partition, "stretch"]
    earlier = Window.partitionBy(*partition).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(*stretch).agg(F.sum("n").alias("n"), F.max("msg_offset").alias("last"), F.count("point").alias("points"))
              .select(*stretch, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
                      F.max("last").over(earlier).alias("last_before"), "points").where("points > 0").drop("points"))
    within = Window.partitionBy(*stretch).orderBy("at")  # equal places see each other
    found = (rows.join(before, stretch)
             .withColumn("n_within", F.sum("n").over(within)).withColumn("last_within", F.max("msg_offset").over(within))
             .where("point is not null"))
    return found.select("point.*", (F.col("n_before") + F.col("n_within")).alias(count),
                        F.greatest("last_before", "last_within").alias(last))


def offset_rewinds(commits: DataFrame) -> DataFrame:
    """Commits that moved a group's position backwards, with the offsets before and after.

    The commit log grows with time, not with traffic, so ordering the commits
    of one (group, partition) in a window is bounded by the commit rate.
    """
    distinct = commits.distinct()
    order = Window.partitionBy("group_id", "msg_partition").orderBy("commit_ts", "committed_offset")
    with_prev = distinct.select("group_id", "msg_partition", "commit_ts", "committed_offset",
                                F.lag("committed_offset").over(order).alias("from_offset"))
    return (with_prev.where(F.col("committed_offset") < F.col("from_offset"))
            .select("group_id", "msg_partition", "commit_ts", "from_offset",
                    F.col("committed_offset").alias("to_offset")))
