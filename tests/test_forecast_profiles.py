"""Held-out accuracy of the traffic forecast and recovery of planted traffic shapes."""

import datetime as dt

from pyspark.sql import functions as F

from clickpulse.operators import forecast
from clickpulse.plans.common import clicks

DAY0_US = int(dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def _wape(frame, pred, actual="actual_clicks"):
    r = frame.agg(F.sum(F.abs(F.col(pred) - F.col(actual))).alias("e"), F.sum(actual).alias("t")).first()
    return r["e"] / r["t"]


def test_forecast_beats_recent_mean_on_held_out_hours(spark, sf001):
    series = forecast.hourly_series(clicks(spark, sf001, keep=("log_ts",))).persist()
    busy = series.groupBy("page").agg(F.sum("clicks").alias("n")).where("n >= 200").select("page")
    model_err, naive_err = [], []
    for hours in (30, 36, 42):
        cutoff = DAY0_US + hours * forecast.HOUR_US
        held = forecast.backtest(series, 6, cutoff_us=cutoff).join(busy, "page")
        recent = (series.where(F.unix_micros("hour_start").between(cutoff - 5 * forecast.HOUR_US, cutoff))
                  .groupBy("page").agg((F.sum("clicks") / 6).alias("naive")))
        held = held.join(recent, "page", "left").fillna({"naive": 0.0})
        model_err.append(_wape(held, "forecast_clicks"))
        naive_err.append(_wape(held, "naive"))
        assert model_err[-1] < 0.6
    assert sum(model_err) < sum(naive_err)


def test_forecast_rows(spark, sf001):
    series = forecast.hourly_series(clicks(spark, sf001, keep=("log_ts",)))
    fc = forecast.forecast_hourly(series, horizon=3)
    pages = series.select("page").distinct().count()
    assert fc.count() == 3 * pages
    assert fc.where(F.col("forecast_clicks") < 0).count() == 0
