"""Data-quality jobs: validation with clean and quarantine tables, copies,
late lines and planted operating anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.functions import naming
from tripwright.functions.parsing import clock_minutes, month_index, service_date, whole_number
from tripwright.operators import quality
from tripwright.operators.parse import typed_lines
from tripwright.plans import sql_text as q
from tripwright.session import gathered, run_folder
from tripwright.sources.tables import RAW_TEXT_COLUMNS, TRIP_RECORD_COLUMNS, trip_records


def write_validated(records: DataFrame, output_root: str) -> tuple[str, str]:
    """Writes clean lines as a typed table and failing lines with their
    reasons as a quarantine table; returns both paths.

    Each write scans the table itself rather than sharing a cache: caching
    the whole table would copy every column of every line to executor disks.
    """
    tagged = quality.reasons_of_typed(typed_lines(records))
    clean_path = f"{output_root}/clean"
    quarantine_path = f"{output_root}/quarantine"
    clean = tagged.where(F.size("reasons") == 0).select(
        "source_file",
        "line_no",
        "service_date",
        F.col("TransportType").alias("transport_type"),
        F.col("Route").alias("route"),
        "departure_minutes",
        "arrival_minutes",
        F.col("passenger_count").alias("passengers"),
        F.col("DepartureStation").alias("departure_station"),
        F.col("ArrivalStation").alias("arrival_station"),
        F.col("delay_minutes").alias("delay"),
    )
    clean.write.mode("overwrite").parquet(clean_path)
    tagged.where(F.size("reasons") > 0).select(*TRIP_RECORD_COLUMNS, "reasons").write.mode("overwrite").parquet(
        quarantine_path
    )
    return clean_path, quarantine_path


def validate_trip_records(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Splits lines into clean and quarantine tables and counts per file and
    reason, read back from what was written."""
    output_root = output_root or run_folder(spark, "validate")
    clean_path, quarantine_path = write_validated(trip_records(spark, data_dir), output_root)
    valid = (
        spark.read.parquet(clean_path)
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("source_file", F.lit("valid").alias("reason"), "lines")
    )
    failed = (
        spark.read.parquet(quarantine_path)
        .select("source_file", F.explode("reasons").alias("reason"))
        .groupBy("source_file", "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return failed.unionByName(valid)


def validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same counts without writing the two tables, in one aggregate."""
    return quality.reason_counts(trip_records(spark, data_dir))


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines failing validation, raw cells unchanged, with their reasons."""
    return quality.with_reasons(trip_records(spark, data_dir)).where(F.size("reasons") > 0)


def duplicate_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of verbatim repeated lines within a file, with their line numbers.

    Lines without a copy are left out before line numbers are collected.
    """
    lines = trip_records(spark, data_dir).select("source_file", "line_no", quality.line_digest().alias("line"))
    copies = F.count(F.lit(1)).over(Window.partitionBy("line"))
    return (
        gathered(lines, "line")
        .withColumn("copies", copies)
        .where("copies >= 2")
        .groupBy("line", "source_file")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_list("line_no")).alias("line_nos"),
        )
        .select("source_file", "first_line_no", "copies", "line_nos")
    )


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's lines with verbatim repeats removed, first occurrence kept."""
    groups = quality.copy_groups(trip_records(spark, data_dir))
    return groups.select("source_file", F.col("first_line_no").alias("line_no"), *RAW_TEXT_COLUMNS)


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose service date is outside the month their file is named for."""
    file_month = naming.batch_month(naming.base_name("source_file"))
    date = service_date("Date")
    records = trip_records(spark, data_dir).select(
        "source_file", "line_no", date.alias("service_date"), file_month.alias("file_month")
    )
    file_index = month_index(
        F.substring("file_month", 1, 4).cast("int"), F.substring("file_month", 6, 2).cast("int")
    )
    late = (file_index - month_index(F.year("service_date"), F.month("service_date"))).cast("int")
    return (
        records.where(F.col("file_month").isNotNull() & F.col("service_date").isNotNull())
        .select("source_file", "line_no", "service_date", "file_month", late.alias("months_late"))
        .where(F.col("months_late") != 0)
    )


def duration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short turnarounds, overnight arrivals and night departures, one row per
    line and kind."""
    dep = clock_minutes("DepartureTime")
    arr = clock_minutes("ArrivalTime")
    parsed = trip_records(spark, data_dir).select(
        "source_file",
        "line_no",
        (arr - dep - whole_number("Delay")).alias("ride_minutes"),
        arr.alias("arr"),
        dep.alias("dep"),
    )
    kinds = F.array(
        F.when(F.col("ride_minutes") <= 5, F.lit("short_turnaround")),
        F.when(F.col("arr") >= 1440, F.lit("overnight")),
        F.when(F.col("dep") < 300, F.lit("night_departure")),
    )
    return parsed.select(
        "source_file", "line_no", F.explode(F.filter(kinds, lambda k: k.isNotNull())).alias("kind"), "ride_minutes"
    )


_REASONS_LIST = f"""list_filter([
    CASE WHEN service_date IS NULL THEN 'bad_date' END,
    CASE WHEN dep_min IS NULL THEN 'bad_departure' END,
    CASE WHEN arr_min IS NULL THEN 'bad_arrival' END,
    CASE WHEN pax IS NULL OR pax < 0 THEN 'bad_passengers' END,
    CASE WHEN dly IS NULL THEN 'bad_delay' END,
    CASE WHEN TransportType IS NULL OR Route IS NULL OR DepartureStation IS NULL OR ArrivalStation IS NULL
         THEN 'missing_label' END], lambda x: x IS NOT NULL)"""

VALIDATE_TRIP_RECORDS_SQL = f"""WITH {q.PARSED_TRIPS},
r AS (SELECT source_file, {_REASONS_LIST} AS reasons FROM parsed)
SELECT source_file, reason, count(*) AS lines FROM (
  SELECT source_file, unnest(CASE WHEN len(reasons) = 0 THEN ['valid'] ELSE reasons END) AS reason FROM r)
GROUP BY ALL"""

QUARANTINE_INVALID_TRIPS_SQL = f"""WITH {q.PARSED_TRIPS},
r AS (SELECT *, {_REASONS_LIST} AS reasons FROM parsed)
SELECT {', '.join(TRIP_RECORD_COLUMNS)}, reasons FROM r WHERE len(reasons) > 0"""

DUPLICATE_TRIP_LINES_SQL = f"""SELECT source_file, min(line_no) AS first_line_no, count(*) AS copies,
  list_sort(list(line_no)) AS line_nos
FROM trip_records GROUP BY source_file, {', '.join(RAW_TEXT_COLUMNS)} HAVING count(*) >= 2"""

DEDUPLICATE_TRIPS_SQL = f"""SELECT source_file, min(line_no) AS line_no, {', '.join(RAW_TEXT_COLUMNS)}
FROM trip_records GROUP BY source_file, {', '.join(RAW_TEXT_COLUMNS)}"""

LATE_RECORDS_SQL = f"""WITH {q.PARSED_TRIPS},
f AS (SELECT source_file, line_no, service_date,
  {q.batch_month("regexp_extract(source_file, '[^/]*$')")} AS file_month FROM parsed)
SELECT * FROM (
  SELECT source_file, line_no, service_date, file_month,
    CAST((CAST(substr(file_month, 1, 4) AS INTEGER) * 12 + CAST(substr(file_month, 6, 2) AS INTEGER))
       - (year(service_date) * 12 + month(service_date)) AS INTEGER) AS months_late
  FROM f WHERE file_month IS NOT NULL AND service_date IS NOT NULL)
WHERE months_late <> 0"""

DURATION_ANOMALIES_SQL = f"""WITH {q.PARSED_TRIPS},
r AS (SELECT source_file, line_no, arr_min - dep_min - dly AS ride_minutes, arr_min, dep_min FROM parsed)
SELECT source_file, line_no, 'short_turnaround' AS kind, ride_minutes FROM r WHERE ride_minutes <= 5
UNION ALL SELECT source_file, line_no, 'overnight', ride_minutes FROM r WHERE arr_min >= 1440
UNION ALL SELECT source_file, line_no, 'night_departure', ride_minutes FROM r WHERE dep_min < 300"""
