"""Replay static data through a streaming job.

The data is delivered to the job's input directory in several out-of-order batches, and the job is
restarted for each one. This exercises its handling of late data, duplicates and restarts.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketmill.sources import scratch
from ticketmill.sources.exports import unpack_archive
from ticketmill.sources.files import Location, write_parquet
from ticketmill.streaming.runner import Inbox

type Job = Callable[[Inbox], StreamingQuery]

DEFAULT_NUM_BATCHES = 3


def replay_rows(df: DataFrame, job: Job, deliveries: int = DEFAULT_NUM_BATCHES) -> None:
    """Replay all rows through the job as Parquet files, in reverse file order."""
    parts_dir = scratch.new_scratch_location(df.sparkSession, "parts")
    written_df = write_parquet(
        df, parts_dir, maxRecordsPerFile=math.ceil(df.count() / deliveries)
    )
    staging_dir = _create_staging_dir(df.sparkSession, deliveries)
    for index, uri in enumerate(sorted(written_df.inputFiles(), reverse=True)):
        file_name = uri.rpartition("/")[2]
        (parts_dir / file_name).move_to(
            staging_dir / f"{index % deliveries}/{file_name}"
        )
    _replay_batches(staging_dir, job)


def replay_exports(
    archive_df: DataFrame, job: Job, deliveries: int = DEFAULT_NUM_BATCHES
) -> None:
    """Replay every file in an archive table through the job, as `<file_id>.csv`."""
    staging_dir = _create_staging_dir(archive_df.sparkSession, deliveries)
    relative_path = F.format_string(
        "%d/%d.csv", F.pmod(F.hash("file_id"), F.lit(deliveries)), "file_id"
    )
    unpack_archive(archive_df.withColumn("name", relative_path), staging_dir)
    _replay_batches(staging_dir, job)


def _create_staging_dir(spark: SparkSession, deliveries: int) -> Location:
    staging_dir = scratch.new_scratch_location(spark, "outbox")
    for batch_index in range(deliveries):
        (staging_dir / str(batch_index)).make_folder()
    return staging_dir


def _replay_batches(staging_dir: Location, job: Job) -> None:
    input_dir = scratch.new_scratch_location(staging_dir.spark, "inbox")
    input_dir.make_folder()
    for batch_name in staging_dir.names():
        (staging_dir / batch_name).move_to(input_dir / batch_name)
        job(Inbox(input_dir.path, poll_seconds=None)).awaitTermination()
