"""Run pipeline stages with checkpoints, so that a later application can resume after a failure.

    <work folder>/<stage>-<id>/part-*.parquet     stage output
    <work folder>/<stage>-of-<input id>.json      manifest with the output folder name and row count

The manifest is written last and named after the stage's input. Partial output is therefore never used, and
a stage whose input has changed finds no manifest and reruns. Nothing in the work folder is ever deleted.
"""

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.llm.queries import read_table
from ticketmill.sources import scratch
from ticketmill.sources.files import Location, ManagedFolder, write_parquet

log = logging.getLogger(__name__)

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def resume_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    folder: str,
    work_folder: str,
) -> DataFrame:
    """Apply the named stages to the folder's `documents` table, skipping those with a manifest in `work_folder`.

    The documents are considered unchanged if their file paths, sizes and modification times are the same.
    Changes to a stage's settings are not detected: delete its manifest to rerun it and all downstream stages.
    Rows pass between stages unmodified, and an empty output is a valid result.
    """
    work_dir = Location(spark, work_folder)
    docs = read_table(spark, folder, "documents")
    input_id = _fingerprint_files(docs)
    for name, stage in stages:
        manifest_file = work_dir / f"{name}-of-{input_id}.json"
        if not manifest_file.exists():
            output_dir = ManagedFolder(work_dir, name)
            with scratch.scope():
                n_rows = write_parquet(stage(spark, docs, folder), output_dir).count()
            manifest_file.create_text(
                json.dumps(
                    {"output": output_dir.path.rpartition("/")[2], "rows": n_rows}
                )
            )
        manifest = json.loads(manifest_file.read_text())
        log.info(
            "Stage %s left %d rows in %s", name, manifest["rows"], manifest["output"]
        )
        docs = spark.read.parquet((work_dir / manifest["output"]).pattern)
        input_id = manifest["output"].rpartition("-")[2]
    return docs


def _fingerprint_files(df: DataFrame) -> str:
    """Hash the metadata of the files containing a table's rows, without reading any data columns."""
    metadata = df.metadataColumn("_metadata")
    hashes_df = df.select(
        F.xxhash64(
            metadata["file_path"],
            metadata["file_size"],
            metadata["file_modification_time"],
        ).alias("mark")
    )
    return (
        f"{(hashes_df.distinct().agg(F.bit_xor('mark')).first()[0] or 0) % 2**64:016x}"
    )
