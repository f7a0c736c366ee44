"""File-system steps on the cluster's Hadoop-compatible storage.

Data is written and read by Spark's tasks. Only names pass through here.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import SparkSession

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
#: Renames under way at once.
RENAMES = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, place = _fs(spark, target)
    fs.mkdirs(place.getParent())
    if fs.exists(place) or not fs.rename(_fs(spark, source)[1], place):
        raise FileExistsError(f"cannot publish {target}")


def publish_partition_files(
    spark: SparkSession, staging: str, target_dir: str, partition: str, name_pattern: str
) -> list[str]:
    """Gives each single-file partition of a staged write its final name.

    ``staging`` must be a folder this run has just written with one part file
    per ``partition=value`` folder; each part file is renamed to
    ``target_dir/name_pattern.format(value)`` and the emptied staging folder
    is removed. Only names are handled on the driver (one per partition).
    An existing target is never overwritten.
    """
    fs, root = _fs(spark, staging)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folders = set()
    published = []
    for status in fs.globStatus(path(f"{staging}/{partition}=*/part-*")) or []:
        part = status.getPath()
        value = unquote(part.getParent().getName().split("=", 1)[1])
        target = f"{target_dir}/{name_pattern.format(value)}"
        folder, place = target.rsplit("/", 1)[0], path(target)
        if folder not in folders:
            fs.mkdirs(path(folder))
            folders.add(folder)
        if fs.exists(place) or not fs.rename(part, place):
            raise FileExistsError(f"cannot publish {target}")
        published.append(target)
    fs.delete(root, True)
    return published


def publish_batches(spark: SparkSession, staging: str, target_dir: str, aside: str) -> None:
    """Gives each staged batch the path that reports name, ``target_dir/<feed>/<batch>``.

    ``staging`` must be a folder this run has just written, partitioned by feed
    and batch. A batch is a folder of part files and moves as a whole. What an
    earlier run left at its path, a folder or a single file, is kept under
    ``aside``. The emptied staging folder is removed.
    """
    fs, root = _fs(spark, staging)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def publish(feed) -> None:
        """Lists the feed's folder once, so that a batch costs a single rename."""
        feed_name = unquote(feed.getName().split("=", 1)[1])
        folder = target_dir if feed_name == NO_VALUE else f"{target_dir}/{feed_name}"
        target = place(folder)
        if not fs.mkdirs(target):
            raise FileExistsError(f"cannot publish to {folder}")
        there = {s.getPath().getName() for s in fs.listStatus(target)}
        for batch in fs.listStatus(feed):
            source = batch.getPath()
            name = unquote(source.getName().split("=", 1)[1])
            if name in there:
                _rename(spark, f"{folder}/{name}", f"{aside}/{folder[len(target_dir) + 1 :]}/{name}")
            if not fs.rename(source, place(f"{folder}/{name}")):
                raise FileExistsError(f"cannot publish {folder}/{name}")

    feeds = [s.getPath() for s in fs.listStatus(root) if s.isDirectory()] if fs.exists(root) else []
    with ThreadPoolExecutor(RENAMES) as pool:
        list(pool.map(publish, feeds))
    fs.delete(root, True)


def set_modified(spark: SparkSession, root: str, times: Iterable[tuple[str, int]]) -> None:
    """Sets the modification times, in milliseconds, of files given by their paths under ``root``."""
    fs, _ = _fs(spark, root)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for name, milliseconds in times:
        fs.setTimes(path(f"{root}/{name}"), milliseconds, -1)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the calling run has made itself, if it was written at all."""
    fs, place = _fs(spark, path)
    fs.delete(place, True)


def remove_own_file(spark: SparkSession, path: str) -> None:
    """Removes a file that the calling run has made itself."""
    fs, place = _fs(spark, path)
    if not fs.delete(place, False):
        raise FileNotFoundError(path)
