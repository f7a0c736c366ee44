"""Synthetic raw trip tables: service calendar, weather days, uniform draws,
planted anomalies, and the whole generator writing one CSV file per month.

The year span defaults to the years named by trip batch files in the landing
and archive listings, so generated data covers the same period as the feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators import synth
from tripwright.operators.outputs import CSV_WRITE_OPTIONS
from tripwright.session import run_folder
from tripwright.sources.filesystem import publish_partition_files
from tripwright.sources.tables import archive_files, landing_files

DEFAULT_SEED = 20210101
BATCH_FILE_PATTERN = r"^rawTransportDataOf_([0-9]{4})_[0-9]{2}\.csv\z"
RAW_CSV_SCHEMA = (
    "Date date, TransportType string, Route string, DepartureTime string, ArrivalTime string, "
    "Passengers int, DepartureStation string, ArrivalStation string, Delay int"
)


def year_span(
    spark: SparkSession, data_dir: str, start_year: int | None = None, end_year: int | None = None
) -> DataFrame:
    """One row (start_year, end_year): the given years, or the first year and
    one past the last year named by monthly trip batch files."""
    if start_year is not None and end_year is not None:
        return spark.range(1).select(F.lit(start_year).alias("start_year"), F.lit(end_year).alias("end_year"))
    names = landing_files(spark, data_dir).select("name").unionByName(archive_files(spark, data_dir).select("name"))
    year = F.regexp_extract("name", BATCH_FILE_PATTERN, 1)
    years = names.where(year != "").select(year.cast("int").alias("y"))
    span = years.agg(F.min("y").alias("start_year"), (F.max("y") + 1).alias("end_year"))
    if start_year is not None:
        span = span.withColumn("start_year", F.lit(start_year))
    if end_year is not None:
        span = span.withColumn("end_year", F.lit(end_year))
    return span


def service_calendar(
    spark: SparkSession,
    data_dir: str,
    start_year: int | None = None,
    end_year: int | None = None,
    full_december: bool = False,
) -> DataFrame:
    """One row per service day with its monthly batch key."""
    return synth.service_days(year_span(spark, data_dir, start_year, end_year), full_december)


def sample_weather_days(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, k: int = synth.WEATHER_DAYS_PER_MONTH
) -> DataFrame:
    """Exactly k extreme-weather days in every month of the calendar."""
    return synth.weather_days(service_calendar(spark, data_dir), seed, k)


def _drawn(spark: SparkSession, data_dir: str, seed: int, full_december: bool = False) -> DataFrame:
    return synth.draw_trips(service_calendar(spark, data_dir, full_december=full_december), seed)


def draw_trips(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Uniformly drawn trips, 32 per calendar day."""
    return _drawn(spark, data_dir, seed).select(*synth.RAW_COLUMNS)


def inject_night_buses(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The drawn trips with about 5% of bus departures moved to 03:xx."""
    return synth.inject_night_buses(_drawn(spark, data_dir, seed), seed).select(*synth.RAW_COLUMNS)


def inject_short_rides(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The drawn trips with about 5% of rides shortened to 1 to 5 minutes."""
    return synth.inject_short_rides(_drawn(spark, data_dir, seed), seed).select(*synth.RAW_COLUMNS)


def apply_weather(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The drawn trips with weather delays and detours on the sampled days."""
    days = synth.weather_days(service_calendar(spark, data_dir), seed)
    return synth.apply_weather(_drawn(spark, data_dir, seed), days, seed).select(*synth.RAW_COLUMNS)


def generated_trips(days: DataFrame, seed: int, per_day: int = synth.TRIPS_PER_DAY) -> DataFrame:
    """The full generator over a calendar: draws, night buses, short rides,
    then weather, all keyed by the same seed."""
    trips = synth.draw_trips(days, seed, per_day)
    trips = synth.inject_night_buses(trips, seed)
    trips = synth.inject_short_rides(trips, seed)
    return synth.apply_weather(trips, synth.weather_days(days, seed), seed)


def write_monthly_csv(spark: SparkSession, trips: DataFrame, output_root: str) -> str:
    """Writes one headed CSV file per month, raw/rawTransportDataOf_YYYY_MM.csv.

    A month is at most per_day x 31 rows, a size set by the parameters, so
    repartitioning by month puts each month whole in one task and one file.
    """
    staging = f"{output_root}/_staging"
    (
        trips.select("batch_id", *[c for c in synth.RAW_COLUMNS if c != "batch_id"])
        .repartition("batch_id")
        .write.partitionBy("batch_id")
        .options(**CSV_WRITE_OPTIONS)
        .csv(staging)
    )
    target = f"{output_root}/raw"
    publish_partition_files(spark, staging, target, "batch_id", "rawTransportDataOf_{}.csv")
    return target


def read_monthly_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Reads generated monthly files back, the batch key taken from the name."""
    df = spark.read.schema(RAW_CSV_SCHEMA).option("header", True).csv(folder)
    key = F.regexp_extract(F.col("_metadata.file_name"), r"_([0-9]{4}_[0-9]{2})\.csv$", 1)
    return df.select(key.alias("batch_id"), *df.columns)


def generate_trips(
    spark: SparkSession,
    data_dir: str,
    start_year: int | None = None,
    end_year: int | None = None,
    seed: int = DEFAULT_SEED,
    output_root: str | None = None,
    full_december: bool = False,
) -> DataFrame:
    """Generates the raw trip table, writes it as monthly CSV files and
    returns the rows read back from them."""
    output_root = output_root or run_folder(spark, "generate_trips")
    days = service_calendar(spark, data_dir, start_year, end_year, full_december)
    folder = write_monthly_csv(spark, generated_trips(days, seed), output_root)
    return read_monthly_csv(spark, folder)


def generate_trips_corrected(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The generator with every calendar day, 31 December included."""
    return generate_trips(spark, data_dir, seed=seed, full_december=True)


SERVICE_CALENDAR_SQL = r"""WITH y AS (
  SELECT min(CAST(regexp_extract(name, '^rawTransportDataOf_([0-9]{4})_[0-9]{2}\.csv$', 1) AS INTEGER)) AS lo,
         max(CAST(regexp_extract(name, '^rawTransportDataOf_([0-9]{4})_[0-9]{2}\.csv$', 1) AS INTEGER)) AS hi
  FROM (SELECT name FROM landing_files UNION ALL SELECT name FROM archive_files)
  WHERE regexp_full_match(name, 'rawTransportDataOf_[0-9]{4}_[0-9]{2}\.csv')
), d AS (
  SELECT CAST(unnest(generate_series(make_date(lo, 1, 1), make_date(hi, 12, 31), INTERVAL 1 DAY)) AS DATE) AS Date FROM y
)
SELECT Date, strftime(Date, '%Y_%m') AS batch_id FROM d WHERE NOT (month(Date) = 12 AND day(Date) = 31)"""
