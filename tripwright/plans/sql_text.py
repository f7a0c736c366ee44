"""SQL fragments (DuckDB dialect) that restate the parsing rules, used by the
expected-result SQL beside each job, which states what the job returns."""

from __future__ import annotations


def whole_number(c: str) -> str:
    return rf"TRY_CAST(NULLIF(regexp_extract({c}, '^\s*(-?[0-9]+)\s*$', 1), '') AS INTEGER)"


def service_date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END"


def clock_minutes(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}:[0-5][0-9]') THEN "
        f"CAST(split_part({c}, ':', 1) AS INTEGER) * 60 + CAST(split_part({c}, ':', 2) AS INTEGER) END"
    )


def pmod(x: str, m: int) -> str:
    return f"((({x}) % {m}) + {m}) % {m}"


def rounded_mean(s: str, n: str) -> str:
    """Half-away-from-zero mean to 2 places, by integer arithmetic."""
    return (
        f"CASE WHEN ({n}) > 0 THEN CAST(sign(CAST({s} AS BIGINT)) * ((200 * abs(CAST({s} AS BIGINT)) + ({n})) "
        f"// (2 * ({n}))) AS DOUBLE) / 100 END"
    )


def mean(s: str, n: str) -> str:
    return f"CASE WHEN ({n}) > 0 THEN CAST({s} AS DOUBLE) / CAST({n} AS DOUBLE) END"


def delay_category(d: str, null_is_long: bool) -> str:
    tail = "ELSE 'Long Delay'" if null_is_long else f"WHEN {d} IS NOT NULL THEN 'Long Delay'"
    return (
        f"CASE WHEN {d} <= 0 THEN 'On Time' WHEN {d} <= 10 THEN 'Short Delay' "
        f"WHEN {d} <= 20 THEN 'Medium Delay' {tail} END"
    )


def format_clock(m: str) -> str:
    return f"CASE WHEN ({m}) IS NOT NULL THEN printf('%02d:%02d', ({m}) // 60, ({m}) % 60) END"


def feed_of(path: str, name: str, zone: str = "raw") -> str:
    p = len(zone) + 1
    return (
        f"CASE WHEN starts_with({path}, '{zone}/') AND ends_with({path}, '/' || {name}) "
        f"AND length({path}) - length({name}) - {p + 1} > 0 "
        f"THEN substr({path}, {p + 1}, length({path}) - length({name}) - {p + 1}) END"
    )


def batch_month(name: str) -> str:
    return rf"NULLIF(regexp_extract({name}, '_([0-9]{{4}}_[0-9]{{2}})\.csv$', 1), '')"


def batch_stem(name: str) -> str:
    return f"split_part(replace({name}, 'raw', ''), '.', 1)"


def output_paths(feed: str, stem: str) -> str:
    return (
        f"'processed/transport/' || {feed} || '/' || {stem} || '_processed.csv' AS transport_output, "
        f"'processed/peakhours/' || {feed} || '/peakhour' || {stem} || '_processed.csv' AS peakhours_output, "
        f"'processed/routes/' || {feed} || '/routes' || {stem} || '_processed.csv' AS routes_output"
    )


# trip_records plus its typed values: service_date, dep_min, arr_min, pax, dly.
PARSED_TRIPS = f"""parsed AS (
  SELECT *,
    {service_date('Date')} AS service_date,
    {clock_minutes('DepartureTime')} AS dep_min,
    {clock_minutes('ArrivalTime')} AS arr_min,
    {whole_number('Passengers')} AS pax,
    {whole_number('Delay')} AS dly
  FROM trip_records
)"""


def output_list(feed: str, stem: str) -> str:
    """The three output paths as a list, in table order."""
    return (
        f"['processed/transport/' || {feed} || '/' || {stem} || '_processed.csv', "
        f"'processed/peakhours/' || {feed} || '/peakhour' || {stem} || '_processed.csv', "
        f"'processed/routes/' || {feed} || '/routes' || {stem} || '_processed.csv']"
    )


def base_name(path: str) -> str:
    return f"regexp_extract({path}, '[^/]*$')"


def _cell(c: str) -> str:
    return f"NULLIF(trim({c}, ' ' || chr(9) || chr(10) || chr(13)), '') AS {c}"


def _whole(c: str) -> str:
    return rf"TRY_CAST(NULLIF(regexp_extract({c}, '^(-?[0-9]+)(\.0)?$', 1), '') AS INTEGER)"


def _moment(minutes: str) -> str:
    return f"to_timestamp(epoch(service_date) + {minutes} * 60)"


# The clean trips: repaired cells, one trip for equal lines of a file, nothing needed missing.
CURATED_TRIPS = f"""trimmed AS (
  SELECT source_file, line_no, {", ".join(_cell(c) for c in (
      "Date", "TransportType", "Route", "DepartureTime", "ArrivalTime",
      "Passengers", "DepartureStation", "ArrivalStation", "Delay"))}
  FROM trip_records
), repaired AS (
  SELECT source_file, line_no,
    CASE WHEN regexp_full_match(Date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}')
      THEN TRY_CAST(replace(Date, '/', '-') AS DATE) END AS service_date,
    CASE lower(TransportType) WHEN 'bus' THEN 'Bus' WHEN 'train' THEN 'Train' WHEN 'tram' THEN 'Tram'
      WHEN 'metro' THEN 'Metro' ELSE TransportType END AS transport_type,
    CASE WHEN regexp_full_match(Route, '(?i)route_[0-9]+') THEN 'Route_' || substr(Route, 7) ELSE Route END AS route,
    {clock_minutes('DepartureTime')} AS departs, {clock_minutes('ArrivalTime')} AS arrives,
    CASE WHEN {_whole('Passengers')} >= 0 THEN {_whole('Passengers')} END AS passengers,
    DepartureStation AS departure_station, ArrivalStation AS arrival_station, {_whole('Delay')} AS delay
  FROM trimmed
), single AS (SELECT * EXCLUDE line_no, min(line_no) AS line_no FROM repaired GROUP BY ALL),
curated AS (
  SELECT *, {_moment('departs')} AS departure_at, {_moment('arrives')} AS arrival_at FROM single
  WHERE route IS NOT NULL AND service_date IS NOT NULL AND departs IS NOT NULL AND arrives IS NOT NULL
)"""
