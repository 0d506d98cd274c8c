"""Parquet targets that change atomically.

A ``VersionedTable`` is a folder of complete table versions plus a commit
log::

    <path>/data/v00000003-<run_id>/   the folders written by one version
    <path>/_commits/v=000000000003/   that version's manifest, one small file

A write produces new data folders no one reads yet; only after Spark has
committed them is the version's manifest written.  Readers list the
manifest folders and read only the highest, so a failed or stopped write is
never seen, the previous version stays readable throughout, and finding
the current version does not read the history.
Writing a new folder also sidesteps Spark's refusal to overwrite a path the
same job reads from, which an upsert (read old version, write new one)
needs.

Old versions are kept; removing them is the operator's retention policy,
not this library's.  All access is through the DataFrame reader and
writer, so it works on any file system Spark can write.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.session import new_run_id, utc_now

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("part", T.StringType(), False),
        T.StructField("folder", T.StringType(), False),
        T.StructField("run_id", T.StringType(), False),
        T.StructField("committed_at", T.TimestampNTZType(), False),
    ]
)
_PART = "part"
_ADDED = "__added"
# Smaller files than with Spark's default, for data that each run writes anew.
_COMPRESSION = "zstd"
_WHOLE = ""


def _is_missing_path(error: AnalysisException) -> bool:
    text = str(error)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def path_exists(spark: SparkSession, path: str) -> bool | None:
    """Whether ``path`` exists, via Hadoop's file system API; ``None`` if unavailable."""
    jvm = getattr(spark, "_jvm", None)
    jsc = getattr(spark, "_jsc", None)
    if jvm is None or jsc is None:
        return None
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(jsc.hadoopConfiguration()).exists(hpath))


def read_parquet_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Read a Parquet folder with ``schema``, or ``None`` if the folder does not exist.

    Any other failure propagates.
    """
    if path_exists(spark, path) is False:
        return None
    try:
        df = spark.read.schema(schema).parquet(path)
        # Listing happens lazily for some sources; force it now.
        df.inputFiles()
        return df
    except AnalysisException as error:
        if _is_missing_path(error):
            return None
        raise


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in ``path``; none if it does not exist.

    Only names are listed, and a failure to list is an error, not an empty folder.
    """
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


class VersionedTable:
    """A Parquet table whose every write is a new, atomically committed version.

    With a ``partition`` expression (for example the month of a date
    column) the table is stored as one folder per partition value, and a
    version is a manifest: the folder holding each partition.  A write may
    then replace only some partitions (``replace_partitions``); the others
    are carried into the new version by reference, not rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        partition: Callable[[], Column] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition = partition

    @property
    def _commits_path(self) -> str:
        return f"{self.path}/_commits"

    def _commit_versions(self) -> list[int]:
        """Version numbers with a commit folder, finished or not, the latest first."""
        names = child_names(self.spark, self._commits_path)
        return sorted((int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit()), reverse=True)

    def _commit_rows(self) -> list:
        """The rows of the latest finished commit; empty before the first write.

        A run that stopped while committing leaves a folder without a manifest file, which is passed over.
        """
        for version in self._commit_versions():
            folder = f"{self._commits_path}/v={version:012d}"
            if any(n.startswith("part-") for n in child_names(self.spark, folder)):
                return self.spark.read.schema(_COMMIT_SCHEMA).parquet(folder).collect()
        return []

    def _manifest(self) -> tuple[int, dict[str, str]]:
        """The latest version and its partition -> folder map; (0, {}) before any write."""
        rows = self._commit_rows()
        if not rows:
            return 0, {}
        return int(rows[0]["version"]), {r[_PART]: r["folder"] for r in rows if r["folder"]}

    def latest_run_id(self) -> str | None:
        """The run id that committed the latest version."""
        rows = self._commit_rows()
        return rows[0]["run_id"] if rows else None

    def version(self) -> int | None:
        """The latest committed version number, or ``None`` before the first write."""
        version, _ = self._manifest()
        return version or None

    def exists(self) -> bool:
        return self.version() is not None

    def partitions(self) -> list[str]:
        """The partition values of the latest version."""
        return sorted(self._manifest()[1])

    def partition_of(self, df: DataFrame) -> Column:
        """The partition value of each row of ``df``."""
        if self.partition is None:
            return F.lit(_WHOLE)
        return F.coalesce(self.partition(), F.lit("none"))

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """The latest committed version (only ``partitions`` if given).

        An empty table before the first write.
        """
        _, manifest = self._manifest()
        wanted = None if partitions is None else set(partitions)
        paths = [
            f"{self.path}/data/{folder}" for part, folder in sorted(manifest.items())
            if wanted is None or part in wanted
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def create_if_absent(self) -> None:
        """Commit an empty first version with the declared schema if no version exists."""
        if not self.exists():
            self.write(self.spark.createDataFrame([], self.schema))

    def write(self, df: DataFrame, run_id: str | None = None) -> int:
        """Replace the whole table with ``df`` as the next version; returns its number."""
        return self._commit(df, run_id, replaced=None)

    def replace_partitions(self, df: DataFrame, partitions: Iterable[str], run_id: str | None = None) -> int:
        """Replace the named partitions with the rows of ``df``; keep all others.

        ``df`` must hold every row the named partitions should have after the
        write, and no row of any other partition.
        """
        return self._commit(df, run_id, replaced=set(partitions))

    def upsert_partitions(
        self, current: DataFrame, batch: DataFrame, keys: Sequence[str], partitions: Iterable[str], run_id: str | None = None
    ) -> int:
        """Replace the named partitions with their ``current`` rows and ``batch``, whose rows win where ``keys`` are equal.

        ``keys`` begin with the table's first column, by which the rows are
        dealt out for writing.  Rows with the same key meet there, so the table
        is shuffled only once.
        """
        both = current.withColumn(_ADDED, F.lit(False)).unionByName(
            batch.select(*self.schema.names).withColumn(_ADDED, F.lit(True))
        )
        return self._commit(both, run_id, replaced=set(partitions), keys=keys)

    def _ranged(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """``df`` with its partition value, dealt out for writing; with ``keys``, added rows replace those with the same key.

        Range-partitioned on (partition value, first column) so each task
        writes a contiguous slice of a few partition values: few files per
        partition, and a large partition still spreads over tasks.
        """
        with_part = df.withColumn(_PART, self.partition_of(df))
        ranged = with_part.repartitionByRange(F.col(_PART), F.col(f"`{self.schema.fields[0].name}`"))
        if not keys:
            return ranged
        added = F.max(_ADDED).over(Window.partitionBy(_PART, *keys))
        return ranged.withColumn("__replaced", added & ~F.col(_ADDED)).filter("NOT __replaced").drop("__replaced", _ADDED)

    def _commit(self, df: DataFrame, run_id: str | None, replaced: set[str] | None, keys: Sequence[str] = ()) -> int:
        run_id = run_id or new_run_id()
        _, manifest = self._manifest()
        version = max(self._commit_versions(), default=0) + 1
        folder = f"v{version:08d}-{run_id}"
        target = f"{self.path}/data/{folder}"
        conformed = df.select(
            *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in self.schema.fields], *([_ADDED] if keys else [])
        )
        if self.partition is None:
            conformed.write.mode("errorifexists").parquet(target, compression=_COMPRESSION)
            written = {_WHOLE: folder}
        else:
            self._ranged(conformed, keys).write.mode("errorifexists").partitionBy(_PART).parquet(target, compression=_COMPRESSION)
            written = {part: f"{folder}/{_PART}={part}" for part in self._written_parts(target)}
        kept = {} if replaced is None else {p: f for p, f in manifest.items() if p not in replaced}
        entries = {**kept, **written}
        if not entries:
            # An empty table still needs a commit row, which points at no folder.
            entries = {_WHOLE: ""}
        now = utc_now()
        rows = [(version, part, folder_of, run_id, now) for part, folder_of in sorted(entries.items())]
        # The manifest file is the commit. A target has one writer at a time.
        self.spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
            f"{self._commits_path}/v={version:012d}"
        )
        return version

    def _written_parts(self, folder: str) -> set[str]:
        """Partition values present in a folder written with partitionBy."""
        prefix = f"{_PART}="
        return {unquote(n[len(prefix):]) for n in child_names(self.spark, folder) if n.startswith(prefix)}


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and return it read back.

    Every later action on the result sees exactly these rows, however the
    sources change, and recomputing a lost partition rereads the files
    instead of replaying the whole lineage.
    """
    df.write.mode("errorifexists").parquet(path, compression=_COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (best effort; needs the JVM gateway)."""
    jvm = getattr(spark, "_jvm", None)
    jsc = getattr(spark, "_jsc", None)
    if jvm is None or jsc is None:
        return
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def as_utc_naive(value: datetime | None) -> datetime | None:
    """A datetime as a zone-less UTC value."""
    if value is None or value.tzinfo is None:
        return value
    from datetime import timezone

    return value.astimezone(timezone.utc).replace(tzinfo=None)
