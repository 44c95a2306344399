"""Physical plans: pruned scans, no Python in the flagship, broadcast lookups, group limits."""

from clickpulse.plans import clicks, consumers, lookups


def _plan(df) -> str:
    spark = df.sparkSession
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_flagship_reads_three_columns_and_runs_no_python(spark, sf001):
    plan = _plan(clicks.click_window_counts(spark, sf001))
    assert "ReadSchema: struct<msg_partition:int,msg_offset:bigint,payload:binary>" in plan
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "partial_count" in plan


def test_lookups_broadcast_the_checked_dimension(spark, sf001):
    plan = _plan(lookups.keyed_lookup(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert "SortMergeJoin" not in plan
    plan = _plan(lookups.chained_lookup(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 2


def test_top_pages_limit_each_window_before_the_shuffle(spark, sf001):
    plan = _plan(clicks.top_pages_per_window(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_resuming_groups_let_the_scan_skip_what_they_have_read(spark, sf001):
    plan = _plan(consumers.consumer_group_resume(spark, sf001))
    pushed = plan.split("PushedFilters: [")[1].split("\n")[0]
    assert "GreaterThanOrEqual(msg_offset," in pushed and "EqualTo(msg_partition," in pushed
    assert "Join" not in plan


def test_sliding_windows_count_each_click_once(spark, sf001):
    plan = _plan(clicks.sliding_window_counts(spark, sf001))
    assert plan.rindex("partial_count") > plan.index("Generate explode")  # counted below the copies
