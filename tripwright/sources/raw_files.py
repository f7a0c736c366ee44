"""Reading a landing zone of real files into the landing-zone tables.

``list_zone`` lists a zone folder as a listing table (path, name, size_bytes,
modified_at) and ``read_trip_lines`` reads its raw CSV trip files into the
``trip_records`` shape: every cell as exact text, with each line's file and
line number, so every job runs unchanged over files on storage.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.functions import naming
from tripwright.session import stable
from tripwright.sources.tables import LISTING_SCHEMA, RAW_TEXT_COLUMNS


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def list_zone(spark: SparkSession, zone_root: str) -> DataFrame:
    """Every object under ``zone_root``, recursively, with its path relative
    to the zone's parent (``raw/<feed>/<name>``), size and modification time.

    Spark's tasks look up sizes and times, so that the time for a file doesn't
    add up in one place. Zero-byte uploads, which Spark's scans leave out, are
    looked up one by one. As in every scan, hidden files and folders don't count.
    The listing is kept as it is now.
    """
    root = _qualified(spark, zone_root)
    parent = root.rsplit("/", 1)[0]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    listing = stable(files.select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at")))
    paths = {unquote(f).replace("file:///", "file:/", 1) for f in files.inputFiles()}
    if len(paths) > listing.count():
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs = place(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        filled = {r.path for r in listing.select("path").collect()}
        empty = [(p, 0, fs.getFileStatus(place(p)).getModificationTime()) for p in paths - filled]
        rows = spark.createDataFrame(empty, "path string, size_bytes bigint, ms long")
        listing = listing.unionByName(rows.select("path", "size_bytes", F.timestamp_millis("ms").alias("modified_at")))
    path = F.substring("path", len(parent) + 2, 1 << 30)
    return listing.select(path.alias("path"), naming.base_name("path").alias("name"), "size_bytes", "modified_at")


def _decoded(path: Column) -> Column:
    """A URL-encoded path as text; a plus sign in it stands for itself."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def list_outputs(spark: SparkSession, output_root: str) -> DataFrame:
    """The batch tables written under ``output_root``, one row per output.

    An output is a folder of part files. It is listed under the path that the
    job reports name, such as ``processed/routes/<feed>/<name>``, with the
    size of its files and the time of the newest. No outputs give no rows.
    """
    zone = _qualified(spark, f"{output_root}/{naming.PROCESSED_ZONE}")
    hzone = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(zone)
    if not hzone.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hzone):
        return spark.createDataFrame([], LISTING_SCHEMA)
    # An output of one file is listed as it is, one of part files under its folder.
    output = F.regexp_extract("path", r"^(.*?_processed\.csv)(/[^/]*)?$", 1)
    files = list_zone(spark, zone).withColumn("path", output).where("path != ''")
    return (
        files.groupBy("path")
        .agg(F.sum("size_bytes").alias("size_bytes"), F.max("modified_at").alias("modified_at"))
        .select("path", naming.base_name("path").alias("name"), "size_bytes", "modified_at")
    )


def text_lines(spark: SparkSession, zone_root: str) -> DataFrame:
    """All lines of the '*.csv' files under ``zone_root``, blank ones included, with their file and scan block."""
    reader = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.csv").option("recursiveFileLookup", True)
    return reader.text(_qualified(spark, zone_root)).select("value", *line_origin())


def line_origin() -> list[Column]:
    return [_decoded(F.col("_metadata.file_path")).alias("file"), F.col("_metadata.file_block_start").alias("block")]


def _fields(line: Column, sep: str) -> Column:
    """The fields of a CSV line as written; a separator inside quotes belongs to its field."""
    plain = "\\Q" + sep + "\\E"
    return F.when(line.contains('"'), F.split(line, plain + '(?=(?:[^"]*"[^"]*")*[^"]*$)')).otherwise(F.split(line, plain))


def _unquoted(field: Column) -> Column:
    inner = F.replace(F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"') & field.endswith('"') & (F.length(field) > 1), inner).when(field != "", field)


def trip_cells(lines: DataFrame, parent: str, sep: str = ",") -> DataFrame:
    """The trips on ``lines`` (value, file, block) as text cells.

    Each file's first line that isn't blank is its header, and the columns bind by
    its names, in whatever order; further columns are left out, missing ones are
    NULL, as are empty fields. ``line_no`` is the line's number in the file: rows
    keep their order within a scan block, so it is the place in the block plus the
    lines of the file's earlier blocks, found from counts, never by sorting a file.
    """
    lines = lines.select(F.rtrim("value", F.lit("\r")).alias("value"), "file", "block", F.monotonically_increasing_id().alias("seq"))
    filled = F.trim("value", F.lit(" \t")) != ""
    head = F.min(F.when(filled, F.struct("seq", "value"))).alias("head")
    blocks = lines.groupBy("file", "block").agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n"), head)
    of_file = Window.partitionBy("file").orderBy("block")
    header = F.first("head", ignorenulls=True).over(of_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    before = F.sum("n").over(of_file.rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("file", "block", "first_seq", F.coalesce(before, F.lit(0)).alias("before"), header.alias("head"))
    names = F.transform(_fields(F.ltrim("head.value", F.lit("\ufeff")), sep), lambda name: F.trim(_unquoted(name)))
    blocks = blocks.withColumn("names", names).select(
        "file", "block", "first_seq", "before", F.col("head.seq").alias("head_seq"),
        *(F.array_position("names", c).cast("int").alias(f"at_{c}") for c in RAW_TEXT_COLUMNS),
    )
    rows = lines.where(filled).join(blocks, ["file", "block"]).where("seq != head_seq").withColumn("fields", _fields(F.col("value"), sep))
    return rows.select(
        F.substring(F.col("file"), len(parent) + 2, 1 << 30).alias("source_file"),
        (F.col("before") + (F.col("seq") - F.col("first_seq")) + 1).cast("int").alias("line_no"),
        *(_unquoted(F.get("fields", F.col(f"at_{c}") - 1)).alias(c) for c in RAW_TEXT_COLUMNS),
    )


def read_trip_lines(spark: SparkSession, zone_root: str, sep: str = ",") -> DataFrame:
    """Raw trip lines of every '*.csv' file under ``zone_root`` as text cells; see :func:`trip_cells`."""
    return trip_cells(text_lines(spark, zone_root), zone_parent(spark, zone_root), sep)


def zone_parent(spark: SparkSession, zone_root: str) -> str:
    """The folder that paths in the zone are relative to."""
    return _qualified(spark, zone_root).rsplit("/", 1)[0]
