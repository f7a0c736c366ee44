"""Validation, quarantine and copy detection for raw trip lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.operators.parse import typed_lines
from tripwright.session import gathered
from tripwright.sources.tables import RAW_TEXT_COLUMNS

# Validation reasons, in the order they are listed on a quarantined line.
REASONS = ("bad_date", "bad_departure", "bad_arrival", "bad_passengers", "bad_delay", "missing_label")
LABEL_COLUMNS = ("TransportType", "Route", "DepartureStation", "ArrivalStation")


def reason_flags() -> list[Column]:
    """One boolean per reason, in :data:`REASONS` order, over typed lines."""
    passengers = F.col("passenger_count")
    return [
        F.col("service_date").isNull(),
        F.col("departure_minutes").isNull(),
        F.col("arrival_minutes").isNull(),
        passengers.isNull() | (passengers < 0),
        F.col("delay_minutes").isNull(),
        F.greatest(*[F.col(c).isNull() for c in LABEL_COLUMNS]),
    ]


def with_reasons(records: DataFrame) -> DataFrame:
    """Raw lines with ``reasons``: each failed rule once, in the listed order."""
    return reasons_of_typed(typed_lines(records)).select(*records.columns, "reasons")


def reasons_of_typed(typed: DataFrame) -> DataFrame:
    """Typed lines with their ``reasons`` array added."""
    tagged = F.array(*[F.when(flag, F.lit(name)) for flag, name in zip(reason_flags(), REASONS)])
    return typed.withColumn("reasons", F.filter(tagged, lambda r: r.isNotNull()))


def reason_counts(records: DataFrame) -> DataFrame:
    """Per file and reason, the number of lines; 'valid' counts clean lines.

    Flags are summed per file first (a partial aggregate of seven longs per
    file) and only then unpivoted, so no line is ever exploded.
    """
    flags = reason_flags()
    sums = [F.sum(F.col(f"f{i}").cast("long")).alias(name) for i, name in enumerate(REASONS)]
    per_file = (
        typed_lines(records).select("source_file", *[flag.alias(f"f{i}") for i, flag in enumerate(flags)])
        .withColumn("valid", ~F.greatest(*[F.col(f"f{i}") for i in range(len(REASONS))]))
        .groupBy("source_file")
        .agg(*sums, F.sum(F.col("valid").cast("long")).alias("valid"))
    )
    return (
        per_file.unpivot("source_file", list(REASONS) + ["valid"], "reason", "lines")
        .where(F.col("lines") > 0)
    )


def copy_groups(records: DataFrame) -> DataFrame:
    """Groups of lines of one file with equal raw cells (NULL equals NULL)."""
    return gathered(records, "source_file", *RAW_TEXT_COLUMNS).groupBy("source_file", *RAW_TEXT_COLUMNS).agg(
        F.min("line_no").alias("first_line_no"),
        F.count(F.lit(1)).alias("copies"),
    )


def line_digest() -> Column:
    """The SHA-256 digest of a line's file and raw cells, which no two unlike lines share.

    It stands in for the cells where only the line numbers of copies are wanted. Each
    cell is written with its length, so that neighbours can't run into each other.
    """
    cells = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in ("source_file", *RAW_TEXT_COLUMNS)]
    return F.unhex(F.sha2(F.concat(*cells), 256))
