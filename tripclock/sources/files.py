"""File utilities for any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache, partial
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.functions.sqltext import literal

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Propagates the shared folder to a streaming query's session from the session that started it.
PROPAGATED_FOLDER_SETTING = "spark.tripclock.sharedFolder"

# Metadata that identifies a version of a file without reading its content.
FILE_STATUS_COLUMNS = ["path", "size", "modified"]
# Maximum number of files to select with an explicit path filter.
PICKED_FILES = 1000
# Caps the number of tasks that Spark uses to list subfolders.
LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_listing_lock = threading.Lock()


@cache
def _create_local_temp_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="tripclock-")).as_uri()


def get_shared_folder(spark: SparkSession) -> str | None:
    """Return the folder shared by all executors, if one is configured."""
    configured_folder = spark.conf.get(
        PROPAGATED_FOLDER_SETTING, None
    ) or spark.conf.get(SHARED_FOLDER_SETTING, None)
    return configured_folder or spark.sparkContext.getCheckpointDir()


def generate_work_path(spark: SparkSession) -> str:
    """Generate a unique path under the shared folder, which survives executor loss.

    On a cluster, the folder must be set in ``spark.checkpoint.dir``. A local session may omit the
    setting, in which case a temporary folder is used and the session config is left unchanged.
    """
    shared_folder = get_shared_folder(spark)
    if not shared_folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_folder = _create_local_temp_folder()
    return f"{shared_folder.rstrip('/')}/tripclock-{uuid.uuid4().hex}"


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``, which has no public PySpark API."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._class = partial(getattr, spark._jvm)
        self._path = self._class("org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(root).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        # Concatenate in the JVM: fetching entries one by one is slow for a long-running stream's commit log.
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._hadoop.listStatus(self._path(folder))
        )
        listing = (
            self._class("scala.collection.mutable.ArraySeq").make(paths).mkString("\n")
        )
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith("."))

    def create_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Move a file or folder. Fails if ``target`` exists."""
        self._hadoop.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        with closing(self._hadoop.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file, creating parent folders as needed. Fails if the file exists."""
        with closing(self._hadoop.create(self._path(path), False)) as stream:
            stream.write(bytearray(content))

    def uri(self, path: str) -> str:
        """Qualify ``path`` with its scheme and authority, so that it resolves identically on every node."""
        return self._hadoop.makeQualified(self._path(path)).toString()


class WorkingFolder:
    """A uniquely named scratch path in the shared folder. Only these paths are ever deleted."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._path = generate_work_path(spark)

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        fs = FileSystem(self._spark, self._path)
        fs._hadoop.delete(fs._path(self._path), True)


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit file listing to one task per core, unless a limit is already configured.

    By default Spark runs one task per subfolder, and each task's result on the driver is many times
    larger than a file entry.
    """
    with _listing_lock:
        if spark.conf.get(LISTING_PARALLELISM_SETTING, None) is not None:
            yield
            return
        spark.conf.set(
            LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
        )
        try:
            yield
        finally:
            spark.conf.unset(LISTING_PARALLELISM_SETTING)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path``, ``size`` and ``modified`` time of each input file under ``path`` without reading it."""
    with _limit_listing_parallelism(spark):
        listing = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
    return listing.selectExpr(
        "_metadata.file_path AS path", "length AS size", "modificationTime AS modified"
    )


def with_file_name(rows: DataFrame, folder: str) -> DataFrame:
    """Add ``file_name``: the ``path`` URI relative to ``folder``, or its basename if it isn't under ``folder``."""
    scheme_and_host = "'^[^/]*:(//[^/]*)?'"
    uri = FileSystem(rows.sparkSession, folder).uri(folder)
    root = f"regexp_replace({literal(uri + '/')}, {scheme_and_host}, '')"
    decoded = (
        f"url_decode(replace(regexp_replace(path, {scheme_and_host}, ''), '+', '%2B'))"
    )
    name_sql = f"if(startswith({decoded}, {root}), substr({decoded}, length({root}) + 1), substring_index({decoded}, '/', -1))"
    return rows.withColumn("file_name", F.expr(name_sql))


def list_files_with_names(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`list_files`, but add ``file_name`` and include empty files, with ``modified`` set to the epoch."""
    listing = list_files(spark, folder)
    jvm = spark._jvm
    # Scans return no rows for empty files, but Spark's file index includes them. The paths stay in the JVM.
    paths = jvm.scala.collection.mutable.ArraySeq.make(
        listing._jdf.inputFiles()
    ).toList()
    paths = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    paths = DataFrame(paths.toDF(), spark)
    all_files = with_file_name(
        listing.union(paths.selectExpr("value", "0L", "timestamp_micros(0)")), folder
    )
    deduplicated = all_files.groupBy("file_name").agg(
        F.expr("max(struct(size, path, modified)) AS file")
    )
    return deduplicated.select("file_name", "file.*")


def with_file_metadata(text: DataFrame) -> DataFrame:
    """Add file metadata and the input split offset to each line of a batch or streaming text source."""
    return text.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_size AS size",
        "_metadata.file_modification_time AS modified",
        "_metadata.file_block_start AS split",
        "value AS line",
    )


def read_pieces(
    spark: SparkSession, folder: str, separator: str | None = None
) -> DataFrame:
    """Read ``folder`` recursively, splitting on ``separator`` or line endings, and apply :func:`with_file_metadata`."""
    with _limit_listing_parallelism(spark):
        return with_file_metadata(
            spark.read.text(folder, lineSep=separator, recursiveFileLookup=True)
        )


def build_file_filter(files: DataFrame) -> Column:
    """Build a predicate on :func:`with_file_metadata` columns that matches all ``files`` and prunes most others."""
    paths = [row.path for row in files.select("path").limit(PICKED_FILES + 1).collect()]
    if len(paths) <= PICKED_FILES:
        return F.expr(f"path IN ({', '.join(map(literal, paths)) or 'NULL'})")
    min_modified = (
        files.where("size > 0")
        .selectExpr("nvl(min(unix_micros(modified)), 0)")
        .first()[0]
    )
    return F.expr(f"modified >= timestamp_micros({min_modified})")


def listing_digest(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file under ``path`` is added, deleted or rewritten."""
    digest_sql = (
        "concat(count(*), '-', hex(nvl(bit_xor(xxhash64(path, size, modified)), 0)))"
    )
    return list_files(spark, path).selectExpr(digest_sql).first()[0]
