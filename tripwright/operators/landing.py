"""Operators over the zone listings: which objects are trip batches, what
their outputs are called, and which outputs exist."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.functions import naming


def trip_batches(listing: DataFrame, zone: str = naming.RAW_ZONE) -> DataFrame:
    """Listed objects whose name ends in '.csv' (case-sensitive), with feed,
    month key, stem and report name derived from path and name."""
    return listing.where(naming.is_trip_batch("name")).select(
        F.col("path").alias("source_file"),
        "name",
        naming.feed_of("path", "name", zone).alias("feed"),
        naming.batch_month("name").alias("month_key"),
        naming.batch_stem("name").alias("stem"),
        naming.report_name("name").alias("batch_name"),
        "size_bytes",
        "modified_at",
    )


def with_output_names(batches: DataFrame) -> DataFrame:
    """Adds transport_output, peakhours_output and routes_output."""
    return batches.select("*", *naming.output_columns(F.col("feed"), F.col("stem")))


OUTPUT_COLUMNS = ("transport_output", "peakhours_output", "routes_output")


def output_presence(batches: DataFrame, processed: DataFrame) -> DataFrame:
    """Per batch, how many of its three outputs exist and which are absent.

    The three names per batch are exploded and matched to the processed
    listing with one equi-join on the path, so the cost is linear in both
    listings; adaptive execution picks broadcast or sort-merge at run time.
    """
    named = with_output_names(batches)
    wanted = named.select(
        "source_file",
        F.posexplode(F.array(*OUTPUT_COLUMNS)).alias("slot", "output"),
    )
    found = processed.select(F.col("path").alias("output"), F.lit(True).alias("present"))
    flags = (
        wanted.join(found, "output", "left")
        .groupBy("source_file")
        .agg(
            F.count("present").alias("present"),
            F.array_sort(F.collect_list(F.when(F.col("present").isNull(), F.col("output")))).alias(
                "missing_outputs"
            ),
        )
    )
    return named.join(flags, "source_file", "left")


def pending(batches: DataFrame, processed: DataFrame) -> DataFrame:
    """Batches that lack at least one of their three outputs."""
    return output_presence(batches, processed).where(F.col("present") < len(OUTPUT_COLUMNS))


def late_arriving(batches: DataFrame) -> DataFrame:
    """Monthly files that landed after a file for a later month of the feed.

    Each file is compared with the others of its feed, at most one for each
    month of the time span. Landing times are compared as instants.
    """
    monthly = batches.where(F.col("month_key").isNotNull() & F.col("feed").isNotNull()).select(
        "source_file", "feed", "month_key", "modified_at"
    )
    landed = F.struct(F.unix_micros("modified_at").alias("at"), F.col("month_key").alias("month"))
    others = F.collect_list(landed).over(Window.partitionBy("feed"))
    overtakes = lambda x: (x["at"] < F.unix_micros("modified_at")) & (x["month"] > F.col("month_key"))
    counted = monthly.withColumn("others", others).withColumn("overtaken_by", F.size(F.filter("others", overtakes)).cast("long"))
    return counted.where("overtaken_by > 0").drop("others")
