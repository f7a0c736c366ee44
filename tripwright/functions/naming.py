"""Names and paths in the landing, processed and archive zones.

A raw trip batch is a listed object whose name ends in '.csv' (case-sensitive)
under ``raw/<feed>/``. Its identity is its path; the three output names and the
report name are derived from its name alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripwright.functions.parsing import col

TRIP_BATCH_SUFFIX = ".csv"
# The trailing month of a batch name, as in rawTransportDataOf_2021_01.csv.
BATCH_MONTH_PATTERN = r"_([0-9]{4}_[0-9]{2})\.csv\z"
# The three output tables: folder under processed/ and file-name prefix.
OUTPUT_TABLES = (("transport", ""), ("peakhours", "peakhour"), ("routes", "routes"))
RAW_ZONE = "raw"
ARCHIVE_ZONE = "archive"
PROCESSED_ZONE = "processed"


def is_trip_batch(name: Column | str = "name") -> Column:
    return col(name).endswith(TRIP_BATCH_SUFFIX)


def feed_of(path: Column | str = "path", name: Column | str = "name", zone: str = RAW_ZONE) -> Column:
    """The folder between '<zone>/' and '/<name>'; NULL when there is none."""
    p, n = col(path), col(name)
    prefix = len(zone) + 1
    inner = F.length(p) - F.length(n) - prefix - 1
    return F.when(
        p.startswith(zone + "/") & p.endswith(F.concat(F.lit("/"), n)) & (inner > 0),
        F.substring(p, prefix + 1, inner),
    )


def base_name(path: Column | str) -> Column:
    return F.substring_index(col(path), "/", -1)


def folder_of_file(path: Column | str, zone: str = RAW_ZONE) -> Column:
    """Feed folder of a file path such as 'raw/fd00012/x.csv'."""
    return feed_of(path, base_name(path), zone)


def batch_month(name: Column | str = "name") -> Column:
    """The trailing YYYY_MM of a batch name, NULL when it has no such form."""
    key = F.regexp_extract(col(name), BATCH_MONTH_PATTERN, 1)
    return F.when(key != "", key)


def batch_stem(name: Column | str = "name") -> Column:
    """The name with every 'raw' removed, cut at its first '.'."""
    return F.substring_index(F.replace(col(name), F.lit("raw"), F.lit("")), ".", 1)


def report_name(name: Column | str = "name") -> Column:
    """The name up to its first '.', 'raw' kept."""
    return F.substring_index(col(name), ".", 1)


def output_path(table: str, prefix: str, feed: Column, stem: Column) -> Column:
    return F.concat(
        F.lit(f"{PROCESSED_ZONE}/{table}/"), feed, F.lit(f"/{prefix}"), stem, F.lit("_processed.csv")
    )


def output_columns(feed: Column, stem: Column) -> list[Column]:
    """transport_output, peakhours_output and routes_output columns."""
    return [
        output_path(table, prefix, feed, stem).alias(f"{table}_output")
        for table, prefix in OUTPUT_TABLES
    ]


def archive_path(path: Column | str = "path") -> Column:
    """'archive/' plus the path after 'raw/'."""
    p = col(path)
    return F.when(
        p.startswith(RAW_ZONE + "/"),
        F.concat(F.lit(ARCHIVE_ZONE + "/"), F.substring(p, len(RAW_ZONE) + 2, 1 << 30)),
    )
