"""The whole monthly job on a folder of uploaded CSV files.

Small operators upload their files through a web form, which keeps each as a row
of ``csv_uploads`` (path, modified_at, content). The job lands them as files in a
run folder of its own, with one folder for each zone, and works on these files
from then on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions import naming
from tripwright.operators.outputs import STAGED_WRITE_OPTIONS
from tripwright.plans.incremental import process_landing_folder
from tripwright.plans.retention import ArchiveCheckFailed
from tripwright.session import run_folder, tasks_for
from tripwright.sources import filesystem
from tripwright.sources.raw_files import list_outputs, list_zone, read_trip_lines
from tripwright.sources.tables import read_table

UPLOAD_ZONE = "uploads"


def csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_uploads").select("path", "modified_at", "content")


def land_files(uploads: DataFrame, root: str) -> None:
    """Writes each upload as a file at its path under ``root``, with its time of landing.

    Tasks write the contents; only names and times pass through Spark's driver. A
    file whose last line has no end gets one.
    """
    spark = uploads.sparkSession
    staging = f"{root}/_landing-{uuid.uuid4().hex[:12]}"
    # The writer ends each row with a line feed of its own.
    content = F.regexp_replace("content", r"\n\z", "").alias("value")
    # Making a file takes longer than writing it, so all cores take part.
    placed = uploads.select("path", content).repartition(tasks_for(uploads), "path")
    placed.write.partitionBy("path").options(lineSep="\n", **STAGED_WRITE_OPTIONS).text(staging)
    filesystem.publish_partition_files(spark, staging, root, "path", "{}")
    filesystem.set_modified(spark, root, uploads.select("path", F.unix_millis("modified_at")).collect())


def _line_sums(spark: SparkSession, path: str) -> tuple:
    """Number of lines and two independent sums of their hashes."""
    lines = spark.read.option("lineSep", "\n").text(path)
    sums = (F.sum(F.xxhash64(F.lit(seed), "value").cast("decimal(38,0)")) for seed in (1, 2))
    return tuple(lines.agg(F.count(F.lit(1)), *sums).first())


def archive_file(spark: SparkSession, root: str, path: str, zone: str = UPLOAD_ZONE) -> str:
    """Moves a file that this run has landed from its zone to the archive; returns its new path.

    The copy is read back and compared first, and only then the landed file is removed.
    """
    target = f"{naming.ARCHIVE_ZONE}/{path[len(zone) + 1 :]}"
    staging = f"{root}/_archiving-{uuid.uuid4().hex[:12]}"
    copy = spark.read.option("lineSep", "\n").text(f"{root}/{path}").coalesce(1).withColumn("copy", F.lit(target))
    copy.write.partitionBy("copy").option("lineSep", "\n").text(staging)
    filesystem.publish_partition_files(spark, staging, root, "copy", "{}")
    if _line_sums(spark, f"{root}/{path}") != _line_sums(spark, f"{root}/{target}"):
        raise ArchiveCheckFailed(f"the archive copy of {path} differs; the file stays where it is")
    filesystem.remove_own_file(spark, f"{root}/{path}")
    return target


def zone_contents(spark: SparkSession, root: str, zone: str = UPLOAD_ZONE) -> DataFrame:
    """Every file in the zones under ``root`` with the data rows read back from it.

    An output of several part files is one file. Headers and blank lines don't count.
    """

    def raw(folder: str, name: str) -> DataFrame:
        rows = read_trip_lines(spark, f"{root}/{folder}").groupBy(F.col("source_file").alias("path")).agg(F.count(F.lit(1)).alias("n"))
        return list_zone(spark, f"{root}/{folder}").select("path", F.lit(name).alias("zone")).join(rows, "path", "left")

    outputs = list_outputs(spark, root)
    # Each part file has a header of its own.
    read = spark.read.schema("first string").option("header", True).option("recursiveFileLookup", True).csv(f"{root}/{naming.PROCESSED_ZONE}")
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    output = F.regexp_extract(file, rf"/({naming.PROCESSED_ZONE}/(?:(?!/{naming.PROCESSED_ZONE}/).)*?_processed\.csv)(/[^/]*)?$", 1)
    rows = read.select(output.alias("path")).groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    processed = outputs.select("path", F.get(F.split("path", "/"), F.lit(1)).alias("zone")).join(rows, "path", "left")
    zones = raw(zone, naming.RAW_ZONE).unionByName(processed).unionByName(raw(naming.ARCHIVE_ZONE, naming.ARCHIVE_ZONE))
    return zones.select("path", "zone", F.coalesce("n", F.lit(0)).cast("long").alias("data_rows"))


def run_uploads(uploads: DataFrame, root: str) -> DataFrame:
    """Lands ``uploads`` under ``root``, builds every file's three outputs, archives the
    file with the smallest path and lists what each zone then holds.

    A second pass over the files must find them all done.
    """
    spark = uploads.sparkSession
    land_files(uploads, root)
    process_landing_folder(spark, f"{root}/{UPLOAD_ZONE}", root, max_batches=None)
    oldest = uploads.where(naming.is_trip_batch(F.col("path"))).agg(F.min("path")).first()[0]
    if oldest is not None:
        archive_file(spark, root, oldest)
    again = process_landing_folder(spark, f"{root}/{UPLOAD_ZONE}", root, max_batches=None)
    if not again.isEmpty():
        raise RuntimeError("a second run found files that were not done")
    return zone_contents(spark, root)


def run_upload_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly job on uploaded CSV files: outputs, archive, and a list of all zones."""
    return run_uploads(csv_uploads(spark, data_dir), run_folder(spark, "run_upload_folder"))
