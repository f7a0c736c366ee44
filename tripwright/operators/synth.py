"""Distributed generation of synthetic raw trip tables.

Every random value is a hash of the seed, the row's key (service date and
trip number within the day) and the field name, so the rows depend on the
parameters only, never on partitioning or task order, and any task can
regenerate any row after a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.functions.parsing import clock_minutes, format_clock, month_key

# The generator's value domains.
TRANSPORT_TYPES = ("Bus", "Train", "Tram", "Metro")
ROUTE_COUNT = 10
STATION_COUNT = 20
DEPARTURE_HOURS = (5, 22)
RIDE_MINUTES = (10, 120)
SHORT_RIDE_MINUTES = (1, 5)
BASE_DELAY = (0, 15)
WEATHER_DELAY = (10, 60)
PASSENGERS = (1, 100)
NIGHT_HOUR = 3
NIGHT_BUS_SHARE = 0.05
SHORT_RIDE_SHARE = 0.05
DETOUR_SHARE = 0.10
WEATHER_DAYS_PER_MONTH = 5
TRIPS_PER_DAY = 32

RAW_COLUMNS = (
    "batch_id",
    "Date",
    "TransportType",
    "Route",
    "DepartureTime",
    "ArrivalTime",
    "Passengers",
    "DepartureStation",
    "ArrivalStation",
    "Delay",
)
_RESOLUTION = 1 << 30


def draw(seed: int, field: str, *keys: Column) -> Column:
    """A non-negative 64-bit draw for one field of one row."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), *keys), F.lit(1 << 62))


def uniform_int(seed: int, field: str, lo: int, hi: int, *keys: Column) -> Column:
    """Integer uniform on [lo, hi]."""
    return (F.lit(lo) + F.pmod(draw(seed, field, *keys), F.lit(hi - lo + 1))).cast("int")


def chance(seed: int, field: str, p: float, *keys: Column) -> Column:
    """True with probability p."""
    return F.pmod(draw(seed, field, *keys), F.lit(_RESOLUTION)) < F.lit(int(round(p * _RESOLUTION)))


def service_days(years: DataFrame, full_december: bool = False) -> DataFrame:
    """One row per service day for a one-row frame of (start_year, end_year),
    end excluded. Without ``full_december`` every 31 December is left out,
    as the legacy monthly generator ended December on the 30th."""
    first = F.make_date(F.col("start_year"), F.lit(1), F.lit(1))
    last = F.make_date(F.col("end_year") - 1, F.lit(12), F.lit(31))
    days = years.where(F.col("start_year") < F.col("end_year")).select(F.explode(F.sequence(first, last)).alias("Date"))
    if not full_december:
        days = days.where(~((F.month("Date") == 12) & (F.dayofmonth("Date") == 31)))
    return days.select("Date", month_key("Date").alias("batch_id"))


def weather_days(days: DataFrame, seed: int, k: int = WEATHER_DAYS_PER_MONTH) -> DataFrame:
    """Exactly k distinct days per month, each k-subset equally likely: the
    days with the k smallest independent draws. The window holds one month."""
    order = Window.partitionBy("batch_id").orderBy(draw(seed, "weather", F.col("Date")), "Date")
    return (
        days.withColumn("r", F.row_number().over(order)).where(F.col("r") <= k).select("batch_id", "Date")
    )


def draw_trips(days: DataFrame, seed: int, per_day: int = TRIPS_PER_DAY) -> DataFrame:
    """``per_day`` trips for each day, every field drawn independently and
    uniformly; keeps ``trip_no`` as the row key for later steps."""
    # A calendar comes from one task; its days are spread before they grow into trips.
    tasks = max(2, days.sparkSession.sparkContext.defaultParallelism)
    trips = days.repartition(tasks, "Date").select("batch_id", "Date", F.explode(F.sequence(F.lit(0), F.lit(per_day - 1))).alias("trip_no"))
    key = (F.col("Date"), F.col("trip_no"))
    mode = F.element_at(F.array(*[F.lit(t) for t in TRANSPORT_TYPES]), uniform_int(seed, "mode", 1, len(TRANSPORT_TYPES), *key))
    departure = uniform_int(seed, "hour", *DEPARTURE_HOURS, *key) * 60 + uniform_int(seed, "minute", 0, 59, *key)
    ride = uniform_int(seed, "ride", *RIDE_MINUTES, *key)
    delay = uniform_int(seed, "delay", *BASE_DELAY, *key)
    return trips.select(
        "batch_id",
        "Date",
        "trip_no",
        mode.alias("TransportType"),
        F.concat(F.lit("Route_"), uniform_int(seed, "route", 1, ROUTE_COUNT, *key)).alias("Route"),
        departure.alias("dep"),
        ride.alias("ride"),
        delay.alias("Delay"),
        uniform_int(seed, "passengers", *PASSENGERS, *key).alias("Passengers"),
        F.concat(F.lit("Station_"), uniform_int(seed, "from", 1, STATION_COUNT, *key)).alias("DepartureStation"),
        F.concat(F.lit("Station_"), uniform_int(seed, "to", 1, STATION_COUNT, *key)).alias("ArrivalStation"),
    ).select(*_with_clocks())


def _with_clocks() -> list[Column]:
    return [
        "batch_id",
        "Date",
        "trip_no",
        "TransportType",
        "Route",
        format_clock("dep").alias("DepartureTime"),
        format_clock(F.col("dep") + F.col("ride") + F.col("Delay")).alias("ArrivalTime"),
        "Passengers",
        "DepartureStation",
        "ArrivalStation",
        "Delay",
    ]


def _unpack(trips: DataFrame) -> DataFrame:
    dep = clock_minutes("DepartureTime")
    return trips.withColumn("dep", dep).withColumn("ride", clock_minutes("ArrivalTime") - dep - F.col("Delay"))


def inject_night_buses(trips: DataFrame, seed: int, p: float = NIGHT_BUS_SHARE) -> DataFrame:
    """Moves a share p of bus departures to hour 3, keeping minute, ride and
    delay, so the arrival moves by the same amount."""
    t = _unpack(trips)
    hit = (F.col("TransportType") == "Bus") & chance(seed, "night", p, F.col("Date"), F.col("trip_no"))
    t = t.withColumn("dep", F.when(hit, F.lit(NIGHT_HOUR * 60) + F.pmod("dep", F.lit(60))).otherwise(F.col("dep")))
    return t.select(*_with_clocks())


def inject_short_rides(trips: DataFrame, seed: int, p: float = SHORT_RIDE_SHARE) -> DataFrame:
    """Replaces a share p of ride times with 1 to 5 minutes."""
    key = (F.col("Date"), F.col("trip_no"))
    t = _unpack(trips)
    short = uniform_int(seed, "short_ride", *SHORT_RIDE_MINUTES, *key)
    t = t.withColumn("ride", F.when(chance(seed, "short", p, *key), short).otherwise(F.col("ride")))
    return t.select(*_with_clocks())


def apply_weather(trips: DataFrame, days: DataFrame, seed: int, p: float = DETOUR_SHARE) -> DataFrame:
    """On weather days, adds 10 to 60 minutes of delay (the arrival moves with
    it) and redraws the route with chance p.

    The weather days are k per calendar month, a size fixed by the calendar
    parameters, so broadcasting them to the join is safe at any data size.
    """
    key = (F.col("Date"), F.col("trip_no"))
    flagged = _unpack(trips).join(
        F.broadcast(days.select("Date", F.lit(True).alias("storm"))), "Date", "left"
    )
    storm = F.col("storm").isNotNull()
    extra = uniform_int(seed, "storm_delay", *WEATHER_DELAY, *key)
    new_route = F.concat(F.lit("Route_"), uniform_int(seed, "detour_route", 1, ROUTE_COUNT, *key))
    out = flagged.select(
        "*",
        F.when(storm, F.col("Delay") + extra).otherwise(F.col("Delay")).alias("new_delay"),
        F.when(storm & chance(seed, "detour", p, *key), new_route).otherwise(F.col("Route")).alias("new_route"),
    )
    out = out.drop("Delay", "Route").withColumnRenamed("new_delay", "Delay").withColumnRenamed("new_route", "Route")
    return out.select(*_with_clocks())
