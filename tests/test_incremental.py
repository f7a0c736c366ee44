"""State and failure cases of the incremental job on a test-built landing zone."""

import os
import tempfile

from pyspark.sql import functions as F

from tests import landing_fixture as fx
from tripwright.operators import landing
from tripwright.sources.tables import lines_of, trip_records


def _zone(spark, **kw):
    return fx.write_zone(spark, tempfile.mkdtemp(prefix="tw-zone-"), **kw)


def _written(spark, out, table):
    """The rows of a written table with the output that holds each."""
    rows = spark.read.option("header", True).option("recursiveFileLookup", True).csv(f"{out}/processed/{table}")
    return rows.withColumn("batch", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2))


def _taken(report):
    return [r.source_file for r in report.orderBy("source_file").collect()]


def test_choosing_batches_does_not_shuffle_their_lines(spark):
    records = trip_records(spark, _zone(spark))
    chosen = lines_of(records, records.select("source_file").distinct(), small=False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert "BroadcastHashJoin" in chosen._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
