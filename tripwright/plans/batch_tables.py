"""The per-batch tables of the monthly job and the clock and date helpers of
its scratch notebook, over the whole ``trip_records`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.parsing import (
    clock_match,
    clock_minutes,
    format_clock,
    minutes_of_match,
)
from tripwright.operators import batch_stats, enrich, parse
from tripwright.plans import sql_text as q
from tripwright.sources.tables import trip_records


def parse_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with typed columns and its file identity."""
    return parse.parse_trip_records(trip_records(spark, data_dir))


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched-trips table with the legacy monthly job's arithmetic."""
    return enrich.enrich_trips(trip_records(spark, data_dir), "compat")


def enrich_trips_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched-trips table with wrapped arrivals and true durations."""
    return enrich.enrich_trips(trip_records(spark, data_dir), "corrected")


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: mean passengers per arrival-hour bucket and the peak flag."""
    return batch_stats.peak_hours(trip_records(spark, data_dir), "compat")


def peak_hours_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: mean passengers per departure hour, unrounded comparison."""
    return batch_stats.peak_hours(trip_records(spark, data_dir), "corrected")


def route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and route: rounded means and the non-null route count."""
    return batch_stats.route_stats(trip_records(spark, data_dir), "compat")


def route_stats_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and route: rounded means and every line counted."""
    return batch_stats.route_stats(trip_records(spark, data_dir), "corrected")


def batch_passenger_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: the unrounded passenger mean behind the peak flag."""
    return batch_stats.batch_passenger_mean(trip_records(spark, data_dir))


def split_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and day read from the hyphen-split date text, no calendar check."""
    parts = F.split(F.col("Date"), "-")

    def piece(i: int):
        text = F.regexp_extract(F.get(parts, i), r"^\s*(-?[0-9]+)\s*\z", 1)
        return F.when(text != "", text.try_cast("int"))

    return trip_records(spark, data_dir).select(
        "source_file", "line_no", piece(0).alias("Year"), piece(1).alias("Month"), piece(2).alias("Day")
    )


def departure_clock_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure clocks rendered as HH:mm:ss in TimeofDepart."""
    matched = trip_records(spark, data_dir).select(
        "source_file", "line_no", "DepartureTime", minutes_of_match(clock_match("DepartureTime")).alias("m")
    )
    return matched.select(
        "source_file",
        "line_no",
        "DepartureTime",
        F.when(F.col("m") < 1440, F.concat(format_clock("m"), F.lit(":00"))).alias("TimeofDepart"),
    )


def parse_arrival_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival clocks as instants on 1970-01-01 UTC; NULL past 23:59."""
    matched = trip_records(spark, data_dir).select(
        "source_file", "line_no", "ArrivalTime", clock_minutes("ArrivalTime").alias("m")
    )
    return matched.select(
        "source_file",
        "line_no",
        "ArrivalTime",
        F.timestamp_seconds(F.when(F.col("m") < 1440, F.col("m")).cast("long") * 60).alias("input_arrivaletime"),
    )


def overnight_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: arrivals in hours 24, 25, 26 and later, and invalid arrivals."""
    hour = F.floor(clock_minutes("ArrivalTime") / 60)

    def count_if(cond):
        return F.count(F.when(cond, 1))

    return (
        trip_records(spark, data_dir)
        .select("source_file", hour.alias("h"))
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            count_if(F.col("h") == 24).alias("hour24"),
            count_if(F.col("h") == 25).alias("hour25"),
            count_if(F.col("h") == 26).alias("hour26"),
            count_if(F.col("h") >= 27).alias("other_overnight"),
            count_if(F.col("h").isNull()).alias("invalid_arrival"),
        )
    )


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: lines, date range, passengers, routes and stations served.

    One scan: each line is exploded into its two station ends, line measures
    count the first end only, and the two distinct counts (routes, stations)
    run after a (file, value) dedup that Spark performs as a partial
    aggregate, so a large file never ships its lines.
    """
    parsed = parse.parse_trip_records(trip_records(spark, data_dir))
    ends = parsed.select(
        "source_file",
        "service_date",
        "passengers",
        "route",
        F.posexplode(F.array("departure_station", "arrival_station")).alias("end", "station"),
    )
    first_end = F.col("end") == 0
    return ends.groupBy("source_file").agg(
        F.count(F.when(first_end, 1)).alias("lines"),
        F.min("service_date").alias("first_date"),
        F.max("service_date").alias("last_date"),
        F.coalesce(F.sum(F.when(first_end, F.col("passengers"))), F.lit(0)).cast("long").alias("passengers"),
        F.count_distinct("route").alias("routes"),
        F.count_distinct("station").alias("stations"),
    )


ENRICH_TRIPS_SQL = f"""WITH {q.PARSED_TRIPS}
SELECT source_file, line_no, service_date AS Date, TransportType, Route, DepartureTime,
  regexp_replace(ArrivalTime, '^2[45]:', '00:') AS ArrivalTime, pax AS Passengers,
  DepartureStation, ArrivalStation, dly AS Delay,
  CAST(year(service_date) AS INTEGER) AS Year, CAST(month(service_date) AS INTEGER) AS Month,
  CAST(day(service_date) AS INTEGER) AS Day,
  {q.delay_category('dly', True)} AS DelayCategory,
  CASE WHEN a2 - dep_min < 0 THEN a2 - dep_min + 720 ELSE a2 - dep_min END AS Duration
FROM (
  SELECT *, CASE WHEN a1 < 1440 THEN a1 END AS a2 FROM (
    SELECT * REPLACE (CASE WHEN dep_min < 1440 THEN dep_min END AS dep_min),
      {q.clock_minutes("regexp_replace(ArrivalTime, '^2[45]:', '00:')")} AS a1
    FROM parsed))"""

ENRICH_TRIPS_CORRECTED_SQL = f"""WITH {q.PARSED_TRIPS}
SELECT source_file, line_no, service_date AS Date, TransportType, Route, DepartureTime,
  {q.format_clock(q.pmod('arr_min', 1440))} AS ArrivalTime, pax AS Passengers,
  DepartureStation, ArrivalStation, dly AS Delay,
  CAST(year(service_date) AS INTEGER) AS Year, CAST(month(service_date) AS INTEGER) AS Month,
  CAST(day(service_date) AS INTEGER) AS Day,
  {q.delay_category('dly', False)} AS DelayCategory,
  {q.pmod('arr_min - dep_min', 1440)} AS Duration
FROM parsed"""

PARSE_TRIP_RECORDS_SQL = f"""WITH {q.PARSED_TRIPS}
SELECT source_file, line_no, service_date, TransportType AS transport_type, Route AS route,
  dep_min AS departure_minutes, arr_min AS arrival_minutes, pax AS passengers,
  DepartureStation AS departure_station, ArrivalStation AS arrival_station, dly AS delay
FROM parsed"""

PEAK_HOURS_SQL = f"""WITH {q.PARSED_TRIPS},
b AS (
  SELECT source_file, pax,
    CAST(CASE WHEN a < 1440 THEN a // 60 END AS INTEGER) AS DepartureHour
  FROM (SELECT *, {q.clock_minutes("regexp_replace(ArrivalTime, '^2[45]:', '00:')")} AS a FROM parsed)
), h AS (
  SELECT source_file, DepartureHour, CAST(sum(pax) AS BIGINT) AS s, count(pax) AS n FROM b GROUP BY ALL
), t AS (
  SELECT source_file, CAST(sum(pax) AS BIGINT) AS bs, count(pax) AS bn FROM b GROUP BY ALL
)
SELECT h.source_file, DepartureHour, {q.rounded_mean('s', 'n')} AS AvgPassengers,
  {q.rounded_mean('s', 'n')} >= {q.mean('bs', 'bn')} AS Peak_hour
FROM h JOIN t USING (source_file)"""

PEAK_HOURS_CORRECTED_SQL = f"""WITH {q.PARSED_TRIPS},
b AS (
  SELECT source_file, pax, CAST({q.pmod('dep_min // 60', 24)} AS INTEGER) AS DepartureHour FROM parsed
), h AS (
  SELECT source_file, DepartureHour, CAST(sum(pax) AS BIGINT) AS s, count(pax) AS n FROM b GROUP BY ALL
), t AS (
  SELECT source_file, CAST(sum(pax) AS BIGINT) AS bs, count(pax) AS bn FROM b GROUP BY ALL
)
SELECT h.source_file, DepartureHour, {q.rounded_mean('s', 'n')} AS AvgPassengers,
  {q.mean('s', 'n')} >= {q.mean('bs', 'bn')} AS Peak_hour
FROM h JOIN t USING (source_file)"""


def _route_stats_sql(trips: str) -> str:
    return f"""WITH {q.PARSED_TRIPS},
g AS (
  SELECT source_file, Route, CAST(sum(pax) AS BIGINT) AS sp, count(pax) AS np,
    CAST(sum(dly) AS BIGINT) AS sd, count(dly) AS nd, {trips} AS Trips
  FROM parsed GROUP BY source_file, Route
)
SELECT source_file, Route, {q.rounded_mean('sp', 'np')} AS AvgPassengers,
  {q.rounded_mean('sd', 'nd')} AS AvgDelay, Trips FROM g"""


ROUTE_STATS_SQL = _route_stats_sql("count(Route)")
ROUTE_STATS_CORRECTED_SQL = _route_stats_sql("count(*)")

BATCH_PASSENGER_MEAN_SQL = f"""WITH {q.PARSED_TRIPS}
SELECT source_file, {q.mean('sum(pax)', 'count(pax)')} AS mean_passengers,
  count(*) AS lines, count(pax) AS passenger_lines
FROM parsed GROUP BY source_file"""

SPLIT_DATE_PARTS_SQL = f"""SELECT source_file, line_no,
  {q.whole_number("string_split(Date, '-')[1]")} AS Year,
  {q.whole_number("string_split(Date, '-')[2]")} AS Month,
  {q.whole_number("string_split(Date, '-')[3]")} AS Day
FROM trip_records"""

DEPARTURE_CLOCK_SECONDS_SQL = f"""WITH {q.PARSED_TRIPS}
SELECT source_file, line_no, DepartureTime,
  CASE WHEN dep_min < 1440 THEN printf('%02d:%02d:00', dep_min // 60, dep_min % 60) END AS TimeofDepart
FROM parsed"""

PARSE_ARRIVAL_CLOCK_SQL = f"""WITH {q.PARSED_TRIPS}
SELECT source_file, line_no, ArrivalTime,
  CASE WHEN arr_min < 1440 THEN to_timestamp(arr_min * 60) END AS input_arrivaletime
FROM parsed"""

OVERNIGHT_ARRIVAL_COUNTS_SQL = f"""WITH {q.PARSED_TRIPS}
SELECT source_file, count(*) AS lines,
  count(*) FILTER (WHERE arr_min // 60 = 24) AS hour24,
  count(*) FILTER (WHERE arr_min // 60 = 25) AS hour25,
  count(*) FILTER (WHERE arr_min // 60 = 26) AS hour26,
  count(*) FILTER (WHERE arr_min // 60 >= 27) AS other_overnight,
  count(*) FILTER (WHERE arr_min IS NULL) AS invalid_arrival
FROM parsed GROUP BY source_file"""

BATCH_PROFILE_SQL = f"""WITH {q.PARSED_TRIPS},
st AS (
  SELECT source_file, count(DISTINCT s) AS stations FROM (
    SELECT source_file, DepartureStation AS s FROM trip_records
    UNION ALL SELECT source_file, ArrivalStation FROM trip_records) WHERE s IS NOT NULL GROUP BY ALL
)
SELECT p.source_file, count(*) AS lines, min(service_date) AS first_date, max(service_date) AS last_date,
  CAST(coalesce(sum(pax), 0) AS BIGINT) AS passengers, count(DISTINCT Route) AS routes,
  coalesce(any_value(st.stations), 0) AS stations
FROM parsed p LEFT JOIN st USING (source_file) GROUP BY p.source_file"""
