"""Network analytics over all trip lines: route, station, mode, hour and day
views for performance reporting and service planning.

Every report groups parsed lines directly; sums and counts are partial
aggregates, so a hot route or station costs no more than any other key.
Windows (shares, ranks, running totals) run only on the aggregated rows,
whose number is bounded by the key domains, never by the line count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.functions.metrics import mean_of
from tripwright.functions.parsing import (
    DELAY_CATEGORIES,
    LONG_DELAY_BOUND,
    delay_category,
    format_clock,
    hour_of_day,
    month_key,
    month_key_index,
    wrap_day,
)
from tripwright.functions import naming
from tripwright.operators import batch_stats, parse
from tripwright.plans import sql_text as q
from tripwright.session import stable
from tripwright.sources.tables import trip_records


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip lines of ``data_dir``, parsed."""
    return parse.parse_trip_records(trip_records(spark, data_dir))


def _count() -> Column:
    return F.count(F.lit(1))


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def _mean(c: str) -> Column:
    return mean_of(F.sum(c), F.count(c))


def route_stats_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route statistics with the whole input as one batch, every line counted."""
    return batch_stats.route_stats(trip_records(spark, data_dir), "corrected", by=())


def peak_hours_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean passengers per departure hour and whether it reaches the overall mean."""
    return batch_stats.peak_hours(trip_records(spark, data_dir), "corrected", by=())


def _route_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        parsed_lines(spark, data_dir)
        .where(F.col("service_date").isNotNull() & F.col("route").isNotNull())
        .select(F.col("route").alias("Route"), month_key("service_date").alias("month_key"), "passengers", "delay")
    )


def monthly_route_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and service month: trips, passengers and unrounded means."""
    return (
        _route_months(spark, data_dir)
        .groupBy("Route", "month_key")
        .agg(
            _count().alias("trips"),
            F.sum("passengers").cast("long").alias("passengers"),
            _mean("passengers").alias("avg_passengers"),
            _mean("delay").alias("avg_delay"),
        )
    )


def _monthly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _route_months(spark, data_dir).groupBy("Route", "month_key").agg(_sum0("passengers").alias("passengers"))


def route_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly passengers per route and the change from the calendar month before."""
    monthly = _monthly_passengers(spark, data_dir).withColumn("i", month_key_index("month_key"))
    w = Window.partitionBy("Route").orderBy("i")
    prev = F.when(F.lag("i").over(w) == F.col("i") - 1, F.lag("passengers").over(w))
    return monthly.select("Route", "month_key", "passengers", prev.alias("prev_passengers")).withColumn(
        "change", F.col("passengers") - F.col("prev_passengers")
    )


def route_ytd_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly passengers per route and the running total within the year."""
    monthly = _monthly_passengers(spark, data_dir)
    w = (
        Window.partitionBy("Route", F.substring("month_key", 1, 4))
        .orderBy("month_key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.select("Route", "month_key", "passengers", F.sum("passengers").over(w).alias("ytd_passengers"))


def delay_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, lines per delay category and their share of the route."""
    counts = (
        parsed_lines(spark, data_dir)
        .select(F.col("route").alias("Route"), delay_category("delay", null_is_long=False).alias("DelayCategory"))
        .groupBy("Route", "DelayCategory")
        .agg(_count().alias("lines"))
    )
    return counts.withColumn("share", F.col("lines") / F.sum("lines").over(Window.partitionBy("Route")))


def delay_category_by_transport_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mode and delay category: lines, mean delay and mean passengers."""
    return (
        parsed_lines(spark, data_dir)
        .select(
            F.col("transport_type").alias("TransportType"),
            delay_category("delay", null_is_long=False).alias("DelayCategory"),
            "delay",
            "passengers",
        )
        .groupBy("TransportType", "DelayCategory")
        .agg(_count().alias("lines"), _mean("delay").alias("avg_delay"), _mean("passengers").alias("avg_passengers"))
    )


def on_time_rate_by_route_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and service month, the share of timed trips that ran on time."""
    return (
        _route_months(spark, data_dir)
        .where(F.col("delay").isNotNull())
        .groupBy("Route", "month_key")
        .agg(_count().alias("timed"), F.count(F.when(F.col("delay") <= 0, 1)).alias("on_time"))
        .withColumn("on_time_rate", F.col("on_time") / F.col("timed"))
    )


def top_delayed_routes_per_month(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The routes with the highest mean delay in each service month."""
    per_route = (
        _route_months(spark, data_dir)
        .where(F.col("delay").isNotNull())
        .groupBy("month_key", "Route")
        .agg(_mean("delay").alias("avg_delay"), _count().alias("lines"))
    )
    w = Window.partitionBy("month_key").orderBy(F.desc("avg_delay"), F.asc("Route"))
    return (
        per_route.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("month_key", "rank", "Route", "avg_delay", "lines")
    )


def top_departure_stations_per_month(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The departure stations boarding the most passengers in each month."""
    per_station = (
        parsed_lines(spark, data_dir)
        .where(F.col("service_date").isNotNull() & F.col("departure_station").isNotNull())
        .groupBy(month_key("service_date").alias("month_key"), F.col("departure_station").alias("DepartureStation"))
        .agg(_sum0("passengers").alias("passengers"), _count().alias("lines"))
    )
    w = Window.partitionBy("month_key").orderBy(F.desc("passengers"), F.asc("DepartureStation"))
    return (
        per_station.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("month_key", "rank", "DepartureStation", "passengers", "lines")
    )


def station_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination matrix with trips, passengers and mean ride duration."""
    return (
        parsed_lines(spark, data_dir)
        .where(F.col("departure_station").isNotNull() & F.col("arrival_station").isNotNull())
        .select(
            F.col("departure_station").alias("DepartureStation"),
            F.col("arrival_station").alias("ArrivalStation"),
            "passengers",
            wrap_day(F.col("arrival_minutes") - F.col("departure_minutes")).alias("duration"),
        )
        .groupBy("DepartureStation", "ArrivalStation")
        .agg(_count().alias("trips"), _sum0("passengers").alias("passengers"), _mean("duration").alias("avg_duration"))
    )


def busiest_hour_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, the departure hour with the greatest mean load."""
    hourly = (
        parsed_lines(spark, data_dir)
        .where(F.col("route").isNotNull() & F.col("departure_minutes").isNotNull() & F.col("passengers").isNotNull())
        .groupBy(F.col("route").alias("Route"), hour_of_day("departure_minutes").alias("hour"))
        .agg(_mean("passengers").alias("avg_passengers"), _count().alias("lines"))
    )
    best = F.max_by(
        F.struct("hour", "avg_passengers", "lines"), F.struct(F.col("avg_passengers"), -F.col("hour"))
    )
    return hourly.groupBy("Route").agg(best.alias("b")).select("Route", "b.hour", "b.avg_passengers", "b.lines")


def weekday_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean passengers by ISO weekday (1 = Monday) and departure hour."""
    return (
        parsed_lines(spark, data_dir)
        .where(F.col("service_date").isNotNull() & F.col("departure_minutes").isNotNull())
        .groupBy(
            (F.weekday("service_date") + 1).alias("weekday"), hour_of_day("departure_minutes").alias("hour")
        )
        .agg(_count().alias("lines"), _mean("passengers").alias("avg_passengers"))
    )


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        parsed_lines(spark, data_dir)
        .where(F.col("service_date").isNotNull())
        .groupBy("service_date")
        .agg(_count().alias("trips"), _sum0("passengers").alias("passengers"), _mean("delay").alias("avg_delay"))
    )


def daily_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service day: trips, passengers and mean delay."""
    return _daily(spark, data_dir)


def daily_ridership_rolling_7d(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Seven-day moving passenger totals per service day.

    Each day's total is sent to the seven days whose window holds it and
    summed there: a distributed aggregate rather than one global ordered
    window, and calendar gaps count as zero by construction.
    """
    daily = stable(_daily(spark, data_dir).select("service_date", "passengers"))
    spread = daily.select(
        F.explode(F.sequence(F.col("service_date"), F.date_add("service_date", days - 1))).alias("service_date"),
        "passengers",
    )
    window_sums = spread.groupBy("service_date").agg(F.sum("passengers").alias("passengers_7d"))
    return daily.join(window_sums, "service_date").select(
        "service_date", "passengers", "passengers_7d", (F.col("passengers_7d") / days).alias("avg_7d")
    )


def extreme_delay_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, service days with a mean delay beyond the medium-delay bound."""
    return (
        parsed_lines(spark, data_dir)
        .where(F.col("service_date").isNotNull())
        .groupBy(naming.folder_of_file("source_file").alias("feed"), "service_date")
        .agg(_count().alias("lines"), _mean("delay").alias("avg_delay"))
        .where(F.col("avg_delay") > LONG_DELAY_BOUND)
    )


def delay_histogram_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count for every delay value per transport mode."""
    return (
        parsed_lines(spark, data_dir)
        .groupBy(F.col("transport_type").alias("TransportType"), "delay")
        .agg(_count().alias("lines"))
    )


def route_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay and long delays per route and departure hour."""
    return (
        parsed_lines(spark, data_dir)
        .where(F.col("route").isNotNull() & F.col("departure_minutes").isNotNull())
        .groupBy(F.col("route").alias("Route"), hour_of_day("departure_minutes").alias("hour"))
        .agg(
            _count().alias("lines"),
            _mean("delay").alias("avg_delay"),
            F.count(F.when(F.col("delay") > LONG_DELAY_BOUND, 1)).alias("long_delays"),
        )
    )


def station_delay_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per departure station: mean delay and the share of long delays."""
    return (
        parsed_lines(spark, data_dir)
        .where(F.col("departure_station").isNotNull())
        .groupBy(F.col("departure_station").alias("DepartureStation"))
        .agg(
            _count().alias("lines"),
            F.count("delay").alias("timed"),
            _mean("delay").alias("avg_delay"),
            F.count(F.when(F.col("delay") > LONG_DELAY_BOUND, 1)).alias("long"),
        )
        .select(
            "DepartureStation",
            "lines",
            "timed",
            "avg_delay",
            F.when(F.col("timed") > 0, F.col("long") / F.col("timed")).alias("long_share"),
        )
    )


def route_service_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and day: trips and the first and last departure."""
    return (
        parsed_lines(spark, data_dir)
        .where(
            F.col("route").isNotNull() & F.col("service_date").isNotNull() & F.col("departure_minutes").isNotNull()
        )
        .groupBy(F.col("route").alias("Route"), "service_date")
        .agg(_count().alias("lines"), F.min("departure_minutes").alias("lo"), F.max("departure_minutes").alias("hi"))
        .select(
            "Route",
            "service_date",
            "lines",
            format_clock("lo").alias("first_departure"),
            format_clock("hi").alias("last_departure"),
        )
    )


def route_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and longest gap between consecutive departures of a route at a
    station on a day.

    Departures are first counted per distinct minute, so the ordered window
    that finds gaps sees at most one row per minute of the day for a group,
    however many trips share it; repeats only add gaps of zero.
    """
    keys = ["Route", "DepartureStation", "service_date"]
    minutes = (
        parsed_lines(spark, data_dir)
        .where(
            F.col("route").isNotNull()
            & F.col("service_date").isNotNull()
            & F.col("departure_station").isNotNull()
            & F.col("departure_minutes").isNotNull()
        )
        .groupBy(
            F.col("route").alias("Route"),
            F.col("departure_station").alias("DepartureStation"),
            "service_date",
            F.col("departure_minutes").alias("m"),
        )
        .agg(_count().alias("n"))
    )
    gap = F.lead("m").over(Window.partitionBy(*keys).orderBy("m")) - F.col("m")
    return (
        minutes.withColumn("gap", gap)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("departures"),
            F.min("m").alias("first"),
            F.max("m").alias("last"),
            F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("max_headway"),
        )
        .where(F.col("departures") >= 2)
        .select(
            *keys,
            "departures",
            ((F.col("last") - F.col("first")) / (F.col("departures") - 1)).alias("avg_headway"),
            "max_headway",
        )
    )


def route_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, distinct departure, arrival and served stations."""
    ends = (
        parsed_lines(spark, data_dir)
        .where(F.col("route").isNotNull())
        .groupBy("route", "departure_station", "arrival_station")
        .agg(_count().alias("lines"))
        .select(
            F.col("route").alias("Route"),
            "lines",
            F.posexplode(F.array("departure_station", "arrival_station")).alias("end", "station"),
        )
    )
    return ends.groupBy("Route").agg(
        F.count_distinct(F.when(F.col("end") == 0, F.col("station"))).alias("departure_stations"),
        F.count_distinct(F.when(F.col("end") == 1, F.col("station"))).alias("arrival_stations"),
        F.count_distinct("station").alias("stations"),
        F.sum(F.when(F.col("end") == 0, F.col("lines"))).alias("lines"),
    )


def transport_type_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service month, each mode's trips and share of the month."""
    counts = (
        parsed_lines(spark, data_dir)
        .where(F.col("service_date").isNotNull())
        .groupBy(month_key("service_date").alias("month_key"), F.col("transport_type").alias("TransportType"))
        .agg(_count().alias("lines"))
    )
    return counts.withColumn("share", F.col("lines") / F.sum("lines").over(Window.partitionBy("month_key")))


_MK = "strftime(service_date, '%Y_%m')"
_HOUR = f"CAST({q.pmod('dep_min // 60', 24)} AS INTEGER)"
_P = f"WITH {q.PARSED_TRIPS}"


def _mean_sql(c: str) -> str:
    return q.mean(f"sum({c})", f"count({c})")


def route_punctuality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and service month, the share of trips in each delay category and its
    change from the calendar month before."""
    months = _route_months(spark, data_dir).where("delay is not null").withColumn("category", delay_category("delay"))
    counts = [F.count_if(F.col("category") == c).alias(c) for c in DELAY_CATEGORIES]
    months = months.groupBy("Route", "month_key").agg(*counts).withColumn("total", sum(F.col(c) for c in DELAY_CATEGORIES))
    order = Window.partitionBy("Route").orderBy("month_key")
    follows = month_key_index("month_key") == month_key_index(F.lag("month_key").over(order)) + 1
    share = {c: F.col(c) / F.col("total") for c in DELAY_CATEGORIES}
    rows = [
        F.struct(F.lit(c).alias("DelayCategory"), F.col(c).alias("lines"), share[c].alias("share"), F.when(follows, share[c] - F.lag(share[c]).over(order)).alias("change"))
        for c in DELAY_CATEGORIES
    ]
    return months.select("Route", "month_key", F.array(*rows).alias("rows")).select("Route", "month_key", F.inline("rows"))


ROUTE_STATS_OVERALL_SQL = f"""{_P}
SELECT Route, {q.rounded_mean('sum(pax)', 'count(pax)')} AS AvgPassengers,
  {q.rounded_mean('sum(dly)', 'count(dly)')} AS AvgDelay, count(*) AS Trips
FROM parsed GROUP BY Route"""

PEAK_HOURS_OVERALL_SQL = f"""{_P},
t AS (SELECT {_mean_sql('pax')} AS m FROM parsed)
SELECT {_HOUR} AS DepartureHour, {q.rounded_mean('sum(pax)', 'count(pax)')} AS AvgPassengers,
  {_mean_sql('pax')} >= any_value(t.m) AS Peak_hour
FROM parsed, t GROUP BY 1"""

MONTHLY_ROUTE_TREND_SQL = f"""{_P}
SELECT Route, {_MK} AS month_key, count(*) AS trips, CAST(sum(pax) AS BIGINT) AS passengers,
  {_mean_sql('pax')} AS avg_passengers, {_mean_sql('dly')} AS avg_delay
FROM parsed WHERE service_date IS NOT NULL AND Route IS NOT NULL GROUP BY ALL"""

_MONTHLY_PASSENGERS = f"""m AS (
  SELECT Route, {_MK} AS month_key, year(service_date) * 12 + month(service_date) AS i,
    CAST(coalesce(sum(pax), 0) AS BIGINT) AS passengers
  FROM parsed WHERE service_date IS NOT NULL AND Route IS NOT NULL GROUP BY ALL
)"""

ROUTE_MONTH_OVER_MONTH_SQL = f"""{_P}, {_MONTHLY_PASSENGERS}
SELECT a.Route, a.month_key, a.passengers, b.passengers AS prev_passengers, a.passengers - b.passengers AS change
FROM m a LEFT JOIN m b ON a.Route = b.Route AND b.i = a.i - 1"""

ROUTE_YTD_RIDERSHIP_SQL = f"""{_P}, {_MONTHLY_PASSENGERS}
SELECT a.Route, a.month_key, a.passengers, CAST(sum(b.passengers) AS BIGINT) AS ytd_passengers
FROM m a JOIN m b ON a.Route = b.Route AND substr(a.month_key, 1, 4) = substr(b.month_key, 1, 4)
  AND b.month_key <= a.month_key
GROUP BY a.Route, a.month_key, a.passengers"""

DELAY_CATEGORY_MIX_SQL = f"""{_P},
c AS (SELECT Route, {q.delay_category('dly', False)} AS DelayCategory, count(*) AS lines FROM parsed GROUP BY ALL)
SELECT Route, DelayCategory, lines, lines / sum(lines) OVER (PARTITION BY Route) AS share FROM c"""

DELAY_CATEGORY_BY_TRANSPORT_TYPE_SQL = f"""{_P}
SELECT TransportType, {q.delay_category('dly', False)} AS DelayCategory, count(*) AS lines,
  {_mean_sql('dly')} AS avg_delay, {_mean_sql('pax')} AS avg_passengers
FROM parsed GROUP BY ALL"""

ON_TIME_RATE_BY_ROUTE_MONTH_SQL = f"""{_P}
SELECT Route, {_MK} AS month_key, count(*) AS timed, count(*) FILTER (WHERE dly <= 0) AS on_time,
  (count(*) FILTER (WHERE dly <= 0)) / count(*) AS on_time_rate
FROM parsed WHERE service_date IS NOT NULL AND Route IS NOT NULL AND dly IS NOT NULL GROUP BY ALL"""

TOP_DELAYED_ROUTES_PER_MONTH_SQL = f"""{_P},
g AS (
  SELECT {_MK} AS month_key, Route, {_mean_sql('dly')} AS avg_delay, count(*) AS lines
  FROM parsed WHERE service_date IS NOT NULL AND Route IS NOT NULL AND dly IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month_key ORDER BY avg_delay DESC, Route) AS INTEGER) AS rank FROM g
)
SELECT month_key, rank, Route, avg_delay, lines FROM r WHERE rank <= 5"""

TOP_DEPARTURE_STATIONS_PER_MONTH_SQL = f"""{_P},
g AS (
  SELECT {_MK} AS month_key, DepartureStation, CAST(coalesce(sum(pax), 0) AS BIGINT) AS passengers, count(*) AS lines
  FROM parsed WHERE service_date IS NOT NULL AND DepartureStation IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month_key ORDER BY passengers DESC, DepartureStation) AS INTEGER)
    AS rank FROM g
)
SELECT month_key, rank, DepartureStation, passengers, lines FROM r WHERE rank <= 10"""

STATION_PAIR_FLOWS_SQL = f"""{_P}
SELECT DepartureStation, ArrivalStation, count(*) AS trips, CAST(coalesce(sum(pax), 0) AS BIGINT) AS passengers,
  {_mean_sql(q.pmod('arr_min - dep_min', 1440))} AS avg_duration
FROM parsed WHERE DepartureStation IS NOT NULL AND ArrivalStation IS NOT NULL GROUP BY ALL"""

BUSIEST_HOUR_PER_ROUTE_SQL = f"""{_P},
g AS (
  SELECT Route, {_HOUR} AS hour, {_mean_sql('pax')} AS avg_passengers, count(*) AS lines
  FROM parsed WHERE Route IS NOT NULL AND dep_min IS NOT NULL AND pax IS NOT NULL GROUP BY ALL
)
SELECT Route, hour, avg_passengers, lines FROM (
  SELECT *, row_number() OVER (PARTITION BY Route ORDER BY avg_passengers DESC, hour) AS r FROM g) WHERE r = 1"""

WEEKDAY_HOUR_LOAD_SQL = f"""{_P}
SELECT CAST(isodow(service_date) AS INTEGER) AS weekday, {_HOUR} AS hour, count(*) AS lines,
  {_mean_sql('pax')} AS avg_passengers
FROM parsed WHERE service_date IS NOT NULL AND dep_min IS NOT NULL GROUP BY ALL"""

_DAILY = f"""d AS (
  SELECT service_date, count(*) AS trips, CAST(coalesce(sum(pax), 0) AS BIGINT) AS passengers,
    {_mean_sql('dly')} AS avg_delay
  FROM parsed WHERE service_date IS NOT NULL GROUP BY ALL
)"""

DAILY_RIDERSHIP_SQL = f"""{_P}, {_DAILY}
SELECT * FROM d"""

DAILY_RIDERSHIP_ROLLING_7D_SQL = f"""{_P}, {_DAILY}
SELECT a.service_date, a.passengers, CAST(sum(b.passengers) AS BIGINT) AS passengers_7d,
  sum(b.passengers) / 7 AS avg_7d
FROM d a JOIN d b ON b.service_date BETWEEN a.service_date - 6 AND a.service_date
GROUP BY a.service_date, a.passengers"""

EXTREME_DELAY_DAYS_SQL = f"""{_P}
SELECT * FROM (
  SELECT regexp_extract(source_file, '^raw/(.*)/[^/]*$', 1) AS feed, service_date, count(*) AS lines,
    {_mean_sql('dly')} AS avg_delay
  FROM parsed WHERE service_date IS NOT NULL GROUP BY ALL)
WHERE avg_delay > 20"""

DELAY_HISTOGRAM_BY_TYPE_SQL = f"""{_P}
SELECT TransportType, dly AS delay, count(*) AS lines FROM parsed GROUP BY ALL"""

ROUTE_DELAY_BY_HOUR_SQL = f"""{_P}
SELECT Route, {_HOUR} AS hour, count(*) AS lines, {_mean_sql('dly')} AS avg_delay,
  count(*) FILTER (WHERE dly > 20) AS long_delays
FROM parsed WHERE Route IS NOT NULL AND dep_min IS NOT NULL GROUP BY ALL"""

STATION_DELAY_HOTSPOTS_SQL = f"""{_P}
SELECT DepartureStation, count(*) AS lines, count(dly) AS timed, {_mean_sql('dly')} AS avg_delay,
  CASE WHEN count(dly) > 0 THEN (count(*) FILTER (WHERE dly > 20)) / count(dly) END AS long_share
FROM parsed WHERE DepartureStation IS NOT NULL GROUP BY ALL"""

ROUTE_SERVICE_SPAN_SQL = f"""{_P}
SELECT Route, service_date, count(*) AS lines, {q.format_clock('min(dep_min)')} AS first_departure,
  {q.format_clock('max(dep_min)')} AS last_departure
FROM parsed WHERE Route IS NOT NULL AND service_date IS NOT NULL AND dep_min IS NOT NULL GROUP BY ALL"""

ROUTE_HEADWAYS_SQL = f"""{_P},
s AS (
  SELECT Route, DepartureStation, service_date, dep_min,
    dep_min - lag(dep_min) OVER (PARTITION BY Route, DepartureStation, service_date ORDER BY dep_min) AS gap
  FROM parsed WHERE Route IS NOT NULL AND service_date IS NOT NULL AND DepartureStation IS NOT NULL
    AND dep_min IS NOT NULL
)
SELECT Route, DepartureStation, service_date, count(*) AS departures,
  (max(dep_min) - min(dep_min)) / (count(*) - 1) AS avg_headway, CAST(max(gap) AS INTEGER) AS max_headway
FROM s GROUP BY ALL HAVING count(*) >= 2"""

ROUTE_STATION_COVERAGE_SQL = """SELECT Route, count(DISTINCT DepartureStation) AS departure_stations,
  count(DISTINCT ArrivalStation) AS arrival_stations,
  (SELECT count(DISTINCT s) FROM (SELECT unnest([t.DepartureStation, t.ArrivalStation]) AS s
     FROM trip_records t WHERE t.Route = r.Route)) AS stations,
  count(*) AS lines
FROM trip_records r WHERE Route IS NOT NULL GROUP BY Route"""

TRANSPORT_TYPE_SHARE_BY_MONTH_SQL = f"""{_P},
c AS (SELECT {_MK} AS month_key, TransportType, count(*) AS lines FROM parsed
      WHERE service_date IS NOT NULL GROUP BY ALL)
SELECT month_key, TransportType, lines, lines / sum(lines) OVER (PARTITION BY month_key) AS share FROM c"""

ROUTE_PUNCTUALITY_TREND_SQL = f"""WITH {q.PARSED_TRIPS},
l AS (
  SELECT Route, strftime(service_date, '%Y_%m') AS month_key, {q.delay_category('dly', True)} AS DelayCategory,
    year(service_date) * 12 + month(service_date) AS i
  FROM parsed WHERE Route IS NOT NULL AND service_date IS NOT NULL AND dly IS NOT NULL
), m AS (SELECT Route, month_key, i, count(*) AS total FROM l GROUP BY ALL),
c AS (SELECT unnest(['On Time', 'Short Delay', 'Medium Delay', 'Long Delay']) AS DelayCategory),
s AS (
  SELECT m.Route, m.month_key, m.i, c.DelayCategory, count(l.Route) AS lines, count(l.Route) / m.total AS share
  FROM m CROSS JOIN c LEFT JOIN l ON l.Route = m.Route AND l.i = m.i AND l.DelayCategory = c.DelayCategory
  GROUP BY m.Route, m.month_key, m.i, c.DelayCategory, m.total
)
SELECT s.Route, s.month_key, s.DelayCategory, s.lines, s.share, s.share - p.share AS change
FROM s LEFT JOIN s p ON p.Route = s.Route AND p.i = s.i - 1 AND p.DelayCategory = s.DelayCategory"""
