"""Invariants of the synthetic trip generator."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tripwright.functions.parsing import clock_minutes
from tripwright.operators import synth
from tripwright.plans import synthetic

SEED = 11


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def days(spark, data_dir):
    return synthetic.service_calendar(spark, data_dir).cache()


@pytest.fixture(scope="module")
def drawn(days):
    return synth.draw_trips(days, SEED).cache()


def _ride(df):
    return clock_minutes("ArrivalTime") - clock_minutes("DepartureTime") - F.col("Delay")


def test_calendar_keeps_the_december_cut(spark, data_dir, days):
    assert days.count() == 1092
    assert days.groupBy(F.year("Date")).count().where("count != 364").count() == 0
    assert days.where((F.month("Date") == 12) & (F.dayofmonth("Date") == 31)).count() == 0
    assert synthetic.service_calendar(spark, data_dir, full_december=True).count() == 1095
    assert synthetic.service_calendar(spark, data_dir, 2021, 2022).count() == 364


def test_five_distinct_weather_days_per_month(spark, data_dir, days):
    weather = synth.weather_days(days, SEED)
    per_month = weather.groupBy("batch_id").agg(F.count_distinct("Date").alias("n"), F.count(F.lit(1)).alias("rows"))
    assert per_month.count() == 36
    assert per_month.where("n != 5 OR rows != 5").count() == 0
    assert weather.where(F.date_format("Date", "yyyy_MM") != F.col("batch_id")).count() == 0
    assert synth.weather_days(days, SEED + 1).exceptAll(weather).count() > 0


def test_draws_are_uniform_and_complete(drawn):
    n = drawn.count()
    assert n == 1092 * 32
    assert drawn.groupBy("Date").count().where("count != 32").count() == 0
    domains = {
        "TransportType": set(synth.TRANSPORT_TYPES),
        "Route": {f"Route_{i}" for i in range(1, 11)},
        "DepartureStation": {f"Station_{i}" for i in range(1, 21)},
        "ArrivalStation": {f"Station_{i}" for i in range(1, 21)},
        "Delay": set(range(0, 16)),
        "Passengers": set(range(1, 101)),
        "hour": set(range(5, 23)),
        "ride": set(range(10, 121)),
    }
    table = drawn.withColumn("hour", F.substring("DepartureTime", 1, 2).cast("int")).withColumn("ride", _ride(drawn))
    for column, domain in domains.items():
        counts = {r[0]: r[1] for r in table.groupBy(column).count().collect()}
        assert set(counts) == domain, column
        for c in counts.values():
            assert abs(c / n - 1 / len(domain)) <= 0.02, column


def test_night_buses(drawn):
    moved = synth.inject_night_buses(drawn, SEED)
    hour = F.substring("DepartureTime", 1, 2).cast("int")
    assert moved.where((hour == 3) & (F.col("TransportType") != "Bus")).count() == 0
    buses = moved.where(F.col("TransportType") == "Bus")
    share = buses.where(hour == 3).count() / buses.count()
    assert abs(share - 0.05) <= 0.01
    joined = moved.select("Date", "trip_no", _ride(moved).alias("a")).join(
        drawn.select("Date", "trip_no", _ride(drawn).alias("b")), ["Date", "trip_no"]
    )
    assert joined.where("a != b").count() == 0
    assert moved.count() == drawn.count()


def test_short_rides(drawn):
    short = synth.inject_short_rides(drawn, SEED)
    ride = _ride(short)
    assert short.where(ride.between(6, 9) | (ride < 1) | (ride > 120)).count() == 0
    share = short.where(ride <= 5).count() / short.count()
    assert abs(share - 0.05) <= 0.01


def test_weather_delays_and_detours(days, drawn):
    weather = synth.weather_days(days, SEED)
    hit = synth.apply_weather(drawn, weather, SEED)
    flagged = hit.join(weather.select("Date", F.lit(1).alias("w")), "Date", "left")
    assert flagged.where(F.col("w").isNull() & ~F.col("Delay").between(0, 15)).count() == 0
    assert flagged.where(F.col("w").isNotNull() & ~F.col("Delay").between(10, 75)).count() == 0
    changed = (
        hit.select("Date", "trip_no", F.col("Route").alias("after"))
        .join(drawn.select("Date", "trip_no", F.col("Route").alias("before")), ["Date", "trip_no"])
        .join(weather.select("Date"), "Date")
    )
    share = changed.where("after != before").count() / changed.count()
    assert abs(share - 0.09) <= 0.03
    assert hit.where(_ride(hit) < 1).count() == 0


def test_generate_writes_monthly_files_and_reads_back(spark, data_dir):
    out = tempfile.mkdtemp(prefix="tw-gen-")
    back = synthetic.generate_trips(spark, data_dir, seed=SEED, output_root=out)
    assert back.count() == 34944
    months = {r.batch_id: r["count"] for r in back.groupBy("batch_id").count().collect()}
    assert len(months) == 36 and months["2021_01"] == 992 and months["2021_12"] == 960 and months["2022_02"] == 896
    names = sorted(n for n in os.listdir(f"{out}/raw") if n.endswith(".csv"))
    assert len(names) == 36 and names[0] == "rawTransportDataOf_2021_01.csv"
    days = synthetic.service_calendar(spark, data_dir)
    expected = synthetic.generated_trips(days, SEED).select(*synth.RAW_COLUMNS)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    arrival_hour = F.substring("ArrivalTime", 1, 2).cast("int")
    assert back.agg(F.max(arrival_hour)).first()[0] in (24, 25, 26)


def test_same_seed_same_rows_whatever_the_partitioning(spark, days):
    a = synthetic.generated_trips(days.repartition(1), SEED).drop("trip_no")
    b = synthetic.generated_trips(days.repartition(7, "Date"), SEED).drop("trip_no")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_corrected_generator_has_every_day(spark, data_dir):
    rows = synthetic.generated_trips(synthetic.service_calendar(spark, data_dir, full_december=True), SEED)
    assert rows.count() == 35040
