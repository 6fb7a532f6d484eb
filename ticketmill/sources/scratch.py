"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, is computed only once, and has a known size that Spark uses
to decide whether to broadcast it. The folders are deleted when the application ends, or earlier when
the enclosing `scope` exits.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ticketmill.errors import Refused
from ticketmill.sources.files import Location, ManagedFolder, uri_pattern, write_parquet

_ROWS_PER_CHUNK_FILE = 100_000

_application_folders: dict[str, str] = {}
_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise Refused("Set spark.checkpoint.dir to a folder that all executors share.")


def _get_application_folder(spark: SparkSession) -> Location:
    """Get or create this application's subfolder of the shared checkpoint folder."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        root = ManagedFolder(
            Location(spark, get_checkpoint_folder(spark)), "ticketmill"
        )
        root.remove_at_exit()
        _application_folders.setdefault(app_id, root.path)
    return Location(spark, _application_folders[app_id])


def new_scratch_location(spark: SparkSession, prefix: str) -> Location:
    """Return a unique scratch location that doesn't exist yet."""
    folder = ManagedFolder(_get_application_folder(spark), prefix)
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in this context. DataFrames backed by them become unreadable."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Eagerly write `df` to scratch space and return a DataFrame that reads it back."""
    return write_parquet(df, new_scratch_location(df.sparkSession, prefix))


def materialize_in_chunks(
    df: DataFrame, prefix: str, chunk_size: int
) -> Iterator[DataFrame]:
    """Materialize `df` once and split it into DataFrames of at most `chunk_size` rows.

    Each chunk is a set of whole files, so reading one doesn't scan the others.
    """
    spark = df.sparkSession
    rows_per_file = min(chunk_size, _ROWS_PER_CHUNK_FILE)
    materialized_df = write_parquet(
        df, new_scratch_location(spark, prefix), maxRecordsPerFile=rows_per_file
    )
    chunks: list[list[str]] = []
    remaining_capacity = 0
    for uri, row_count in sorted(
        materialized_df.groupBy("_metadata.file_path").count().collect()
    ):
        if row_count > remaining_capacity:
            chunks.append([])
            remaining_capacity = chunk_size
        chunks[-1].append(uri_pattern(uri))
        remaining_capacity -= row_count
    return (spark.read.schema(df.schema).parquet(*files) for files in chunks)
