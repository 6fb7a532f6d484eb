from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.rows import (
    append_rows,
    create_df,
    result,
    ticket,
    collect_sorted_tuples,
    write_snapshot,
)
from ticketmill.errors import Refused, WriteConflictError
from ticketmill.sources import scratch
from ticketmill.sources.files import Location
from ticketmill.sources.snapshot import Snapshot
from ticketmill.sources.store import Store
from ticketmill.sources.tables import RESULTS, TICKETS


@pytest.fixture
def three_files(spark, tmp_path) -> Store:
    """Return a store with tickets 0 to 29 in three files, file pruning enabled and special characters in its path."""
    store = Store(spark, str(tmp_path / "störe [1] {a} 50%"), few_files=1)
    for start in (0, 10, 20):
        append_rows(store, TICKETS, map(ticket, range(start, start + 10)))
    return store


def test_failed_transaction_rolls_back(spark, store):
    append_rows(store, TICKETS, [ticket(1)])
    with pytest.raises(KeyboardInterrupt), store.transaction() as txn:
        txn.clear_all()
        txn.append(RESULTS, create_df(spark, RESULTS, [result(1, 1)]))
        raise KeyboardInterrupt
    assert (store.read(TICKETS).count(), store.read(RESULTS).count()) == (1, 0)


def test_reads_are_snapshot_isolated_from_table_replacement(spark, store):
    append_rows(store, TICKETS, [ticket(1)])
    original_df = store.read(TICKETS)
    with store.transaction() as txn:
        txn.replace(TICKETS, original_df.withColumn("id", F.lit(2)))
    assert collect_sorted_tuples(original_df, "id") == [(1,)]
    assert collect_sorted_tuples(Store(spark, store.root.path).read(TICKETS), "id") == [
        (2,)
    ]


def test_empty_append_is_noop_and_replaced_folders_become_obsolete(spark, store):
    append_rows(store, TICKETS, [ticket(1)])
    append_rows(store, TICKETS, [])
    assert (store.latest().version, store.obsolete_folders()) == (1, [])
    (old_file,) = store.read(TICKETS).inputFiles()
    with store.transaction() as txn:
        txn.replace(TICKETS, create_df(spark, TICKETS, [ticket(2)]))
    (obsolete_dir,) = store.obsolete_folders()
    assert obsolete_dir in old_file


def test_writers_conflict_only_on_the_same_table(spark, store):
    concurrent_store = Store(spark, store.root.path)
    with store.transaction() as txn:
        txn.append(TICKETS, create_df(spark, TICKETS, [ticket(1)]))
        append_rows(concurrent_store, RESULTS, [result(1, 1)])
    with pytest.raises(WriteConflictError), store.transaction() as txn:
        txn.append(TICKETS, create_df(spark, TICKETS, [ticket(2)]))
        append_rows(concurrent_store, TICKETS, [ticket(3)])
    assert collect_sorted_tuples(store.read(TICKETS), "id") == [(1,), (3,)]
    assert store.read(RESULTS).count() == 1


def test_upsert_rewrites_only_files_with_matching_keys(spark, three_files):
    original_files = set(three_files.read(TICKETS).inputFiles())
    with three_files.transaction() as txn:
        txn.upsert(
            TICKETS,
            create_df(spark, TICKETS, [ticket(15, text="new"), ticket(99, text="new")]),
        )
    updated_df = three_files.read(TICKETS)
    assert len(original_files & set(updated_df.inputFiles())) == 2
    assert collect_sorted_tuples(updated_df, "id", "text") == [
        (n, "new" if n in (15, 99) else f"ticket {n}") for n in [*range(30), 99]
    ]


def test_update_rewrites_only_files_with_matching_rows(three_files):
    original_files = set(three_files.read(TICKETS).inputFiles())
    with three_files.transaction() as txn:
        txn.update(
            TICKETS,
            find=lambda df: df.filter("id = 3"),
            edit=lambda df: df.filter("id != 3"),
        )
    updated_df = three_files.read(TICKETS)
    assert (len(original_files & set(updated_df.inputFiles())), updated_df.count()) == (
        2,
        29,
    )


def test_partial_rewrite_preserves_model_partition_values(spark, three_files):
    models = [
        None,
        "",
        "3.10",
        "lab/slate:v2",
        "a b+c%20=é",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    append_rows(
        three_files,
        RESULTS,
        [result(result_id, 1, model=model) for result_id, model in enumerate(models)],
    )
    assert len(three_files.latest().paths[RESULTS.name]) == 1
    original_files = set(three_files.read(RESULTS).inputFiles())
    with three_files.transaction() as txn:
        txn.update(
            RESULTS,
            lambda df: df.filter("id = 4"),
            lambda df: df.withColumn("escalated", F.lit(1)),
        )
    updated_df = three_files.read(RESULTS)
    assert len(original_files & set(updated_df.inputFiles())) == len(models) - 1
    assert collect_sorted_tuples(updated_df, "id", "model", "escalated") == [
        (n, model, n == 4) for n, model in enumerate(models)
    ]
    assert three_files.obsolete_folders() == []


def test_results_are_sorted_by_ticket_id_and_max_id_is_tracked(spark, store):
    append_rows(
        store, RESULTS, [result(result_id, -result_id) for result_id in range(9)]
    )
    assert store.read(RESULTS).toArrow()["ticket_id"].to_pylist() == list(range(-8, 1))
    for next_id, expected_max_id in ((20, 8), (3, 20), (None, 20)):
        with store.transaction() as txn:
            assert txn.highest_id(RESULTS) == expected_max_id
        append_rows(store, RESULTS, [result(next_id, 1)])


def test_upsert_partially_rewrites_external_folder_with_different_partitioning(
    spark, three_files, tmp_path
):
    external_df = create_df(spark, RESULTS, [result(1, 1), result(2, 2)]).withColumn(
        "day", F.col("id")
    )
    external_df.write.partitionBy("day").parquet(str(tmp_path / "outside"))
    with three_files.transaction() as txn:
        txn.adopt(RESULTS, [Location(spark, str(tmp_path / "outside")).uri])
        txn.upsert(RESULTS, create_df(spark, RESULTS, [result(2, 9)]))
    assert collect_sorted_tuples(three_files.read(RESULTS), "id", "ticket_id") == [
        (1, 1),
        (2, 9),
    ]


def test_store_can_be_moved(spark, three_files, tmp_path):
    Path(three_files.root.path).rename(tmp_path / "moved")
    assert Store(spark, str(tmp_path / "moved")).read(TICKETS).count() == 30


def test_trial_store_does_not_modify_source_snapshot(spark, tmp_path):
    snapshot_dir = write_snapshot(tmp_path, tickets=[ticket(1)])
    original_contents = {path: path.read_bytes() for path in tmp_path.iterdir()}
    store = Snapshot(spark, snapshot_dir).trial_store(TICKETS)
    with store.transaction() as txn:
        txn.upsert(TICKETS, create_df(spark, TICKETS, [ticket(1, text="new")]))
    assert collect_sorted_tuples(store.read(TICKETS), "text") == [("new",)]
    assert {path: path.read_bytes() for path in tmp_path.iterdir()} == original_contents


def test_failed_overwrite_preserves_file_contents(spark, tmp_path):
    def create_text_df(text):
        return spark.range(1, numPartitions=1).select(F.lit(text).cast("string"))

    file = Location(spark, str(tmp_path / "report.md"))
    file.replace_text(create_text_df("first"))
    file.replace_text(create_text_df("second 😀"))
    with pytest.raises(Exception, match="broken off"):
        file.replace_text(create_text_df(F.raise_error("broken off")))
    assert Location(spark, str(tmp_path)).names() == ["report.md"]
    with pytest.raises(FileExistsError):
        file.create_text("third")
    assert file.read_text() == "second 😀\n"


def test_scope_removes_only_its_own_scratch_folders(spark):
    outer_df = scratch.materialize(spark.range(3), "outer")
    with scratch.scope():
        inner_dir = scratch.new_scratch_location(spark, "inner")
        inner_dir.make_folder()
        assert inner_dir.path.startswith(scratch.get_checkpoint_folder(spark))
    assert not inner_dir.exists()
    assert outer_df.count() == 3


def test_chunks_respect_size_limit_and_cover_all_rows(spark):
    chunks = [
        collect_sorted_tuples(chunk_df)
        for chunk_df in scratch.materialize_in_chunks(
            spark.range(0, 50, 1, 2), "work", 20
        )
    ]
    assert max(map(len, chunks)) <= 20
    assert sorted(sum(chunks, [])) == [(n,) for n in range(50)]


def test_cluster_requires_shared_checkpoint_dir():
    def make_session_stub(master: str, conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_checkpoint_folder(
            make_session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert Path(
        scratch.get_checkpoint_folder(make_session_stub("local[2]", {}))
    ).is_dir()
    with pytest.raises(Refused, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(make_session_stub("yarn", {}))
