"""Model jobs: the forecast's arithmetic on a built table, and held-out
accuracy on the trip tables."""

import os

import pytest
from pyspark.sql import functions as F

from tripwright.plans import models


def test_shrunk_level_arithmetic(spark):
    # Made-up monthly means: one key with three months, one with a single month.
    series = spark.createDataFrame(
        [("R1", 8, 100, 10.0), ("R1", 8, 101, 20.0), ("R1", 8, 102, 30.0), ("R2", 8, 102, 50.0)],
        "Route string, hour int, m int, y double",
    )
    got = {r.Route: r.forecast for r in models.shrunk_level(series, shrink_months=2).collect()}
    hour_mean = (10 + 20 + 30 + 50) / 4
    assert got["R1"] == pytest.approx((3 * 20 + 2 * hour_mean) / 5)
    assert got["R2"] == pytest.approx((1 * 50 + 2 * hour_mean) / 3)


def test_forecast_beats_last_month_on_held_out_month(spark, data_root):
    result = models.backtest_hourly_load(spark, os.path.join(data_root, "sf0.01")).first()
    assert result.keys > 100
    assert result.forecast_mae < result.last_month_mae
    assert result.forecast_mae <= result.mean_mae


def test_forecast_covers_every_route_hour(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    forecast = models.hourly_load_forecast(spark, data_dir)
    assert forecast.select("forecast_month").distinct().collect()[0][0] == "2024_01"
    series = models.monthly_hourly_load(models.parsed_lines(spark, data_dir))
    assert forecast.count() == series.select("Route", "hour").distinct().count()


def test_risk_model_is_no_worse_than_base_rate_on_held_out_dates(spark, data_root):
    result = models.backtest_risk_model(spark, os.path.join(data_root, "sf0.01"), "2023-07-01").first()
    assert result.lines > 1000
    assert result.model_log_loss <= result.base_rate_log_loss * 1.01


def test_risk_cells_count_every_timed_line(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    scored = models.long_delay_risk_model(spark, data_dir)
    parsed = models.parsed_lines(spark, data_dir)
    assert scored.agg(F.sum("lines")).first()[0] == parsed.where(F.col("delay").isNotNull()).count()
    assert scored.where((F.col("long_delay_probability") < 0) | (F.col("long_delay_probability") > 1)).count() == 0


def test_backtests_report_one_row(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    forecast = models.hourly_load_forecast_backtest(spark, data_dir).collect()
    risk = models.long_delay_risk_backtest(spark, data_dir).collect()
    assert len(forecast) == 1 and forecast[0].keys > 0
    assert len(risk) == 1 and risk[0].lines > 0


def test_no_trips_give_no_risks(spark, data_root, tmp_path):
    trips = spark.read.parquet(os.path.join(data_root, "sf0.001", "trip_records.parquet"))
    trips.limit(0).write.parquet(f"{tmp_path}/trip_records.parquet")
    for job in (models.long_delay_risk_model, models.long_delay_risk_backtest):
        empty, full = job(spark, str(tmp_path)), job(spark, os.path.join(data_root, "sf0.001"))
        assert empty.count() == 0
        assert empty.dtypes == full.dtypes
