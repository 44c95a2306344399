"""Per-page traffic forecasts for capacity planning and alerting.

The model is a seasonal profile with a level correction, fitted per page
with aggregates only:

* ``seasonal(page, hour of day)``: the page's mean clicks in that hour of the
  day over the history;
* ``level``: the page's clicks in the most recent hours against what its
  profile expected for them, damped toward 1 so that one burst does not
  carry over in full;
* the forecast of a future hour is ``seasonal * level``, blended with the
  page's recent hourly mean, which covers pages with a short history.

Series are built from arrival time (``log_ts``): the payload's 12-hour clock
folds afternoon event times onto the morning, so it cannot show a daily curve.
Everything is grouped by page and hour, so the work is one pass over the
clicks plus tables of pages x hours; future hours come from a per-page
``sequence``, never from a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000


def hourly_series(clicks: DataFrame, time_col: str = "log_ts") -> DataFrame:
    """``page, hour_start, clicks``: clicks per page per whole hour of ``time_col``."""
    return (clicks.groupBy("page", F.date_trunc("hour", time_col).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("clicks")))


def forecast_hourly(series: DataFrame, horizon: int = 6, recent_hours: int = 6,
                    damping: float = 0.5, blend: float = 0.7,
                    last_hour_us: int | None = None, first_hour_us: int | None = None) -> DataFrame:
    """Forecast ``horizon`` hours after the last hour of ``series`` for every page in it.

    Returns ``page, window_start, window_end, horizon, forecast_clicks``.
    ``last_hour_us`` / ``first_hour_us`` (epoch microseconds of hour starts)
    fix the history span; by default it is taken from the series, without
    hours at its end that hold little more than stragglers.
    """
    if last_hour_us is None or first_hour_us is None:
        first, last = history_span(series)
        first_hour_us = first if first_hour_us is None else first_hour_us
        last_hour_us = last if last_hour_us is None else last_hour_us
    history = series.where(F.unix_micros("hour_start").between(first_hour_us, last_hour_us))
    hours = (last_hour_us - first_hour_us) // HOUR_US + 1
    days = max(hours / 24.0, 1.0)
    recent_start_us = last_hour_us - (recent_hours - 1) * HOUR_US
    recent_hods = sorted({((recent_start_us + i * HOUR_US) // HOUR_US) % 24 for i in range(recent_hours)})

    hod = F.hour("hour_start")
    seasonal = history.groupBy("page", hod.alias("hod")).agg((F.sum("clicks") / days).alias("seasonal"))
    expected_recent = (seasonal.where(F.col("hod").isin(recent_hods))
                       .groupBy("page").agg(F.sum("seasonal").alias("expected")))
    recent = (history.where(F.unix_micros("hour_start") >= recent_start_us)
              .groupBy("page").agg(F.sum("clicks").alias("recent_sum")))
    pages = series.select("page").distinct()
    level = (pages.join(recent, "page", "left").join(expected_recent, "page", "left")
             .select("page",
                     (F.coalesce("recent_sum", F.lit(0)) / recent_hours).alias("recent_mean"),
                     (F.lit(1.0) + F.lit(damping) * ((F.coalesce("recent_sum", F.lit(0)) + 1)
                                                     / (F.coalesce("expected", F.lit(0.0)) + 1) - 1))
                     .alias("level")))
    future = level.select("page", "recent_mean", "level",
                          F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    future = future.withColumn("window_start", F.timestamp_micros(F.lit(last_hour_us) + F.col("horizon") * HOUR_US))
    with_profile = future.join(seasonal.withColumnRenamed("hod", "_hod"),
                               (future["page"] == seasonal["page"]) & (F.hour(future["window_start"]) == F.col("_hod")),
                               "left").drop(seasonal["page"])
    forecast = (F.lit(blend) * F.coalesce("seasonal", F.lit(0.0)) * F.col("level")
                + F.lit(1 - blend) * F.col("recent_mean"))
    return with_profile.select(
        "page", "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        F.col("horizon").cast("int"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_clicks"))


def history_span(series: DataFrame) -> tuple[int, int]:
    """First hour of a series and its last finished one, in epoch microseconds; zeros if it is empty.

    An hour at the end counts as finished with a tenth of the median hour's clicks.
    """
    totals = series.groupBy(F.unix_micros("hour_start").alias("hour")).agg(F.sum("clicks").alias("n")).toPandas()  # a row per hour
    finished = totals[totals["n"] >= totals["n"].median() / 10]
    return (int(totals["hour"].min()), int(finished["hour"].max())) if len(totals) else (0, 0)


def backtest(series: DataFrame, holdout_hours: int = 6, cutoff_us: int | None = None,
             **options) -> DataFrame:
    """Fit on the hours up to ``cutoff_us`` and join forecasts of the next ``holdout_hours`` with what happened.

    ``cutoff_us`` (epoch microseconds of an hour start) defaults to
    ``holdout_hours`` before the last hour.  Returns
    ``page, window_start, forecast_clicks, actual_clicks``; hours without
    clicks count as 0.
    """
    span = series.agg(F.min(F.unix_micros("hour_start")).alias("lo"),
                      F.max(F.unix_micros("hour_start")).alias("hi")).first()
    cutoff = cutoff_us if cutoff_us is not None else span["hi"] - holdout_hours * HOUR_US
    fc = forecast_hourly(series, horizon=holdout_hours, last_hour_us=cutoff, first_hour_us=span["lo"], **options)
    actual = series.where(F.unix_micros("hour_start").between(cutoff + 1, cutoff + holdout_hours * HOUR_US)).select(
        "page", F.col("hour_start").alias("window_start"), F.col("clicks").alias("actual_clicks"))
    return (fc.join(actual, ["page", "window_start"], "left")
            .select("page", "window_start", "forecast_clicks",
                    F.coalesce("actual_clicks", F.lit(0)).alias("actual_clicks")))
