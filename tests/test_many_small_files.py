"""Making a file takes far longer than writing a few rows, so the files of many small
batches are dealt out to several tasks. The lines are made up for the tests."""

import re

from pyspark.sql import functions as F
from tripwright.plans import  uploads
from tripwright.sources import filesystem
from tripwright.sources.tables import RAW_TEXT_COLUMNS

CELLS = ("2022-03-01", "Bus", "Route_1", "08:10", "08:30", "4", "Station_1", "Station_2", "5")


def one_line_files(spark, n=40):
    cells = (F.lit(v).alias(c) for c, v in zip(RAW_TEXT_COLUMNS, CELLS))
    path = F.format_string("raw/fd1/rawTransportDataOf_%04d_01.csv", F.col("id") + 1900)
    return spark.range(n).coalesce(1).select(path.alias("source_file"), F.lit(2).alias("line_no"), *cells)


def tasks_of_writes(monkeypatch, module):
    """Instead of being written, tables tell how many tasks would write them."""
    tasks = {}
    count = lambda tables, *_, **__: tasks.update({name: df.rdd.getNumPartitions() for name, df in tables.items()})
    monkeypatch.setattr(module, "write_batches", count)
    return tasks


def test_several_tasks_land_uploads(spark, monkeypatch, tmp_path):
    writers = set()
    publish = filesystem.publish_partition_files

    def note_writers(spark, staging, *rest):
        files = spark.read.text(staging).inputFiles()
        writers.update(re.search(r"/part-(\d+)", f)[1] for f in files)
        return publish(spark, staging, *rest)

    monkeypatch.setattr(filesystem, "publish_partition_files", note_writers)
    files = spark.range(40).coalesce(1).select(F.format_string("uploads/fd1/%d.csv", "id").alias("path"), F.current_timestamp().alias("modified_at"), F.lit("Date\n").alias("content"))
    uploads.land_files(files, str(tmp_path))
    assert len(writers) > 1
