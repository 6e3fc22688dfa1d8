"""Folders on the cluster's shared file system, for job outputs and intermediate tables.

Existing outputs are never overwritten. Each output is written to a sibling staging path and then
renamed, so it is either complete or absent, and a restarted job can safely reuse it.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pubsync.errors import InvalidInput

OutputPath = str | os.PathLike | None

_scoped_scratch_folders: ContextVar[list[Folder]] = ContextVar("made_in_scope")

# Maps Hadoop URI schemes to their PyArrow equivalents, for file systems that both support.
_ARROW_SCHEMES = {
    **{scheme: scheme for scheme in ("file", "hdfs", "gs", "abfs", "abfss")},
    **dict.fromkeys(("s3", "s3a", "s3n"), "s3"),
}


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to a PyArrow URI. Raises `InvalidInput` for unsupported schemes."""
    scheme, _, remainder = uri.partition(":")
    if scheme not in _ARROW_SCHEMES:
        supported_schemes = ", ".join(_ARROW_SCHEMES)
        raise InvalidInput(
            f"tasks cannot open {uri}; choose a folder on one of: {supported_schemes}"
        )
    return f"{_ARROW_SCHEMES[scheme]}:{remainder}"


class Folder:
    """A path on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __fspath__(self) -> str:
        return self.path

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, for use outside Spark."""
        return self._file_system.makeQualified(self._location).toUri().toString()

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, independent of working directory and default file system."""
        return self._file_system.makeQualified(self._location).toString()

    def uri_for_tasks(self) -> str:
        """Create this folder if needed and return its PyArrow URI with mount points resolved."""
        self._file_system.mkdirs(self._location)
        return to_arrow_uri(
            self._file_system.resolvePath(self._location).toUri().toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def publish(self, write_fn: Callable[[str], object]) -> None:
        """Call ``write_fn`` with a staging path, then rename the staging path to this one."""
        if self.exists():
            raise FileExistsError(
                f"{self.path} exists already and is never overwritten"
            )
        staging_folder = Folder(self.spark, f"{self.path}.draft-{uuid.uuid4().hex}")
        write_fn(staging_folder.path)
        staging_folder.move_to(self.path)

    def move_to(self, path: str) -> None:
        """Rename this newly written output to ``path``, which must not exist."""
        target = Folder(self.spark, path)
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"could not move {self.path} to {path}")

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the Parquet table at this path."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def write(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Publish ``rows`` as a Parquet table and read it back."""
        self.publish(lambda path: rows.write.parquet(path, partitionBy=partition_by))
        written_df = self.read(rows.schema)
        if partition_by is None:
            return written_df
        return written_df.to(
            StructType([written_df.schema[name] for name in rows.columns])
        )

    def write_checked(
        self, rows: DataFrame, validate_fn: Callable[[DataFrame], None]
    ) -> DataFrame:
        """Like `write`, but publish nothing if ``validate_fn`` raises on the staged data."""

        def write_and_validate(path: str) -> None:
            rows.write.parquet(path)
            validate_fn(Folder(self.spark, path).read(rows.schema))

        self.publish(write_and_validate)
        return self.read(rows.schema)

    def write_once(
        self, compute_fn: Callable[[], DataFrame], partition_by: str | None = None
    ) -> DataFrame:
        """Return the table at this path, computing and publishing it only if it does not exist."""
        return self.read() if self.exists() else self.write(compute_fn(), partition_by)

    def write_bytes(self, content: bytes) -> None:
        """Publish a small file at this path."""

        def write_file(path: str) -> None:
            stream = self._file_system.create(Folder(self.spark, path)._location)
            try:
                stream.write(content)
            finally:
                stream.close()

        self.publish(write_file)

    def write_note(self, text: str) -> None:
        """Publish a small text file at this path."""
        self.write_bytes(text.encode())

    def read_note(self) -> str:
        """Read the text file that `write_note` wrote to this path."""
        stream = self._file_system.open(self._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def claim(self, name: str, settings: str) -> None:
        """Record this folder's job settings. Raises `InvalidInput` if they differ on a restart."""
        settings_file = self / name
        if not settings_file.exists():
            settings_file.write_note(settings)
        elif settings_file.read_note() != settings:
            raise InvalidInput(
                f"{self.path} was started with other settings; see {settings_file.path}"
            )


@cache
def _create_local_root() -> str:
    return Path(tempfile.mkdtemp(prefix="pubsync-")).as_uri()


def get_shared_root(spark: SparkSession) -> Folder:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may do without one; it is given a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _create_local_root()
    return Folder(spark, root)


def resolve_job_folder(
    spark: SparkSession, job_name: str, output: OutputPath = None
) -> Folder:
    """Return the job's output folder: ``output`` if given, else a new one under the shared root."""
    if output is not None:
        return Folder(spark, output)
    return get_shared_root(spark) / "pubsync" / f"{job_name}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty folder under the shared root that is deleted when the application exits."""
    scratch_folder = resolve_job_folder(spark, "scratch")
    scratch_folder._file_system.mkdirs(scratch_folder._location)
    scratch_folder._file_system.deleteOnExit(scratch_folder._location)
    return scratch_folder


def _remove_scratch(scratch_folder: Folder) -> None:
    scratch_folder._file_system.delete(scratch_folder._location, True)
    scratch_folder._file_system.cancelDeleteOnExit(scratch_folder._location)


def _write_scratch(spark: SparkSession, rows: DataFrame) -> Folder:
    scratch_folder = create_scratch_folder(spark)
    rows.write.parquet(scratch_folder.path, mode="append")
    return scratch_folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table that lasts until the application or `scratch_scope` ends.

    Unlike caching, this survives executor loss, and it gives the optimizer accurate size
    statistics for choosing a join strategy.
    """
    scratch_folder = _write_scratch(rows.sparkSession, rows)
    _scoped_scratch_folders.get([]).append(scratch_folder)
    return scratch_folder.read(rows.schema)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's `materialize` tables on exit. The block must write out its own results."""
    token = _scoped_scratch_folders.set([])
    try:
        yield
    finally:
        for scratch_folder in _scoped_scratch_folders.get():
            _remove_scratch(scratch_folder)
        _scoped_scratch_folders.reset(token)


class WorkingTable:
    """A scratch table for state in an iterative computation. Only the latest version is kept."""

    def __init__(self, rows: DataFrame, spark: SparkSession | None = None):
        self._scratch = _write_scratch(spark or rows.sparkSession, rows)
        self.rows = self._scratch.read(rows.schema)

    def replace(self, rows: DataFrame) -> None:
        """Write the next version before deleting the current one, which it may be derived from."""
        next_folder = _write_scratch(self._scratch.spark, rows)
        self.release()
        self._scratch, self.rows = next_folder, next_folder.read(rows.schema)

    def release(self) -> None:
        """Delete this table's scratch folder."""
        _remove_scratch(self._scratch)


@contextmanager
def scratch_table(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but read the table with ``spark`` and delete it when the block exits."""
    table = WorkingTable(rows, spark)
    try:
        yield table.rows
    finally:
        table.release()
