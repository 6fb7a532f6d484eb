"""Tests for reading and writing CSV. The exports are synthetic, and some are intentionally malformed."""

import csv
import io
import random
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward import build_edge_case_tables
from tests.rows import collect_dicts, create_df, ticket, collect_sorted_tuples
from tests.sql_check import assert_same_rows
from ticketmill.errors import Refused
from ticketmill.sources.exports import (
    HEADERS,
    WHOLE_FILE_BYTES,
    Exports,
    parse_archive_file_id,
)
from ticketmill.sources.tables import EXPORT_FILES, TICKETS
from ticketmill.sources.ticket_csv import read_ticket_csv, write_ticket_csv
from ticketmill.vocabulary import TICKET_CONTENT

HEADER = ",".join(HEADERS.values())

field_text = st.text(st.sampled_from('a\0 ,"\r\n\\\t#é😀\u2028\ufeff'), max_size=8)


def parse_with_csv_module(file_id: int, content: str) -> list[dict]:
    lines = [
        line
        for line in csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        if line
    ]
    if not lines or not set(HEADERS.values()) <= set(lines[0]):
        return []
    indices = {field: lines[0].index(name) for field, name in HEADERS.items()}
    return [
        {"file_id": file_id}
        | {
            field: "".join(line[index : index + 1]) or None
            for field, index in indices.items()
        }
        for line in lines[1:]
    ]


def make_archived_exports(spark, *contents: str) -> Exports:
    files = [
        {"file_id": file_id, "content": content}
        for file_id, content in enumerate(contents)
    ]
    return Exports.from_contents(create_df(spark, EXPORT_FILES, files))


def make_split_exports(spark, directory: Path, *contents: str) -> Exports:
    """Write each string to a CSV file and load the files with split reads forced on."""
    for file_id, content in enumerate(contents):
        (directory / f"{file_id}.csv").write_bytes(content.encode())
    return Exports.from_path(spark, str(directory), whole_file_bytes=0)


def collect_records_with_file_ids(exports: Exports) -> list[dict]:
    return collect_dicts(
        exports.records().withColumn("file_id", parse_archive_file_id("file_id"))
    )


@pytest.fixture
def tiny_blocks(configure, as_if_large, monkeypatch):
    """Expose incorrect split points by making many records span blocks and using one record per chunk."""
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    monkeypatch.setattr("ticketmill.sources.exports._RECORDS_PER_PIECE", 1)


@st.composite
def export_text(draw) -> str:
    header = draw(st.permutations([*HEADERS.values(), "Desk, floor", 'a "b"']))
    buffer = io.StringIO()
    writer = csv.writer(
        buffer, quoting=draw(st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    )
    writer.writerows(
        [
            header,
            *draw(st.lists(st.lists(field_text, max_size=len(header)), max_size=8)),
        ]
    )
    return draw(st.sampled_from(["", "\ufeff", "\n"])) + buffer.getvalue()


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(export_text(), min_size=8, max_size=12))
def test_parsed_records_match_csv_module(spark, tmp_path_factory, contents):
    expected = [
        row
        for file_id, content in enumerate(contents)
        for row in parse_with_csv_module(file_id, content)
    ]
    assert_same_rows(
        collect_dicts(make_archived_exports(spark, *contents).records()), expected
    )
    assert_same_rows(
        collect_records_with_file_ids(
            make_split_exports(spark, tmp_path_factory.mktemp("split"), *contents)
        ),
        expected,
    )


def test_whole_file_and_split_reads_match_for_random_quoting(
    spark, tmp_path, tiny_blocks
):
    rng = random.Random(0)
    tokens = ['"', '""', ',"', '",', ",", "\n", "\r\n", "\r", "a", "b" * 30]
    contents = [
        HEADER + "\n" + "".join(rng.choices(tokens, k=size))
        for size in [*range(30), 300, 600, 900]
    ]
    whole_file_rows = collect_dicts(make_archived_exports(spark, *contents).records())
    assert_same_rows(
        collect_records_with_file_ids(make_split_exports(spark, tmp_path, *contents)),
        whole_file_rows,
    )


def test_unbalanced_quote_does_not_consume_rest_of_file(spark, tmp_path):
    trailing_rows = "plain,TV,Bug\n" * 2_000
    contents = [
        f"{HEADER}\nx,{product},Bug\n{trailing_rows}"
        for product in ('27" screen', '"never closed')
    ]
    exports = make_split_exports(spark, tmp_path, *contents)
    assert (
        max(
            len(records)
            for (records,) in collect_sorted_tuples(exports.pieces, "records")
        )
        <= 256
    )
    assert exports.records().count() == 2 * 2_001


def test_preserves_long_field_and_unbalanced_quote(spark):
    log = 'line "x",\r\n' * 100_000
    content = f'{HEADER}\n"{log.replace('"', '""')}",27" screen,Bug\nnext,TV,Bug\n'
    assert collect_sorted_tuples(
        make_archived_exports(spark, content).records(), "description", "product"
    ) == [(log, '27" screen'), ("next", "TV")]


def test_large_header_only_file_has_no_records(spark):
    assert make_archived_exports(spark, HEADER + "\n" * 200).records().isEmpty()


def test_headers_must_match_exactly(spark):
    header_checks_df = make_archived_exports(
        spark, HEADER, '\ufeff\n"a, b",Ticket Type ,Ticket Channel\r\nx', ""
    ).check_headers()
    assert collect_sorted_tuples(header_checks_df) == [
        (0, True, "", HEADER.replace(",", ", ")),
        (
            1,
            False,
            "Ticket Description, Product Purchased, Ticket Type, Ticket Priority",
            "a, b, Ticket Type , Ticket Channel",
        ),
        (2, False, HEADER.replace(",", ", "), ""),
    ]


@pytest.mark.parametrize("whole_file_bytes", [WHOLE_FILE_BYTES, 2])
def test_whole_file_and_split_reads_match_for_edge_cases(
    spark, tmp_path, tiny_blocks, whole_file_bytes
):
    unbalanced_quote_csv = (
        f'{HEADER}\nfirst,27" screen,Bug\n' + '"line a\nline b",TV,Bug\n' * 60
    )
    files = [
        file for file in build_edge_case_tables()["export_files"] if file["content"]
    ]
    files.append({"file_id": 99, "content": unbalanced_quote_csv})
    for file in files:
        (tmp_path / f"week [1] {file['file_id']}.csv").write_bytes(
            file["content"].encode()
        )

    exports = Exports.from_path(spark, str(tmp_path), whole_file_bytes)
    expected = [
        row
        for file in files
        for row in parse_with_csv_module(file["file_id"], file["content"])
    ]
    assert_same_rows(
        collect_dicts(
            exports.records().withColumn("file_id", parse_archive_file_id("file_id"))
        ),
        expected,
    )
    assert collect_sorted_tuples(
        exports.check_headers().withColumn("file_id", parse_archive_file_id("file_id"))
    ) == collect_sorted_tuples(
        Exports.from_contents(create_df(spark, EXPORT_FILES, files)).check_headers()
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(*[field_text | st.none()] * 4), min_size=40, max_size=80))
def test_ticket_csv_round_trips_with_spark_and_csv_module(
    spark, tmp_path_factory, contents
):
    output_dir = str(tmp_path_factory.mktemp("csv"))
    version_dir = write_ticket_csv(
        create_df(spark, TICKETS, [dict(zip(TICKET_CONTENT, row)) for row in contents]),
        output_dir,
    )

    expected = [
        {name: value or None for name, value in zip(TICKET_CONTENT, row)}
        for row in contents
    ]
    assert_same_rows(collect_dicts(read_ticket_csv(spark, output_dir)), expected)
    csv_module_rows = [
        {name: value or None for name, value in row.items()}
        for file in Path(version_dir).glob("*.csv")
        for row in csv.DictReader(io.StringIO(file.read_bytes().decode(), newline=""))
    ]
    assert_same_rows(csv_module_rows, expected)


def test_special_character_combinations_round_trip(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product('a\0", \n\r\\', repeat=length)
    ]
    write_ticket_csv(
        create_df(
            spark, TICKETS, [dict.fromkeys(TICKET_CONTENT, text) for text in texts]
        ),
        str(tmp_path),
    )
    assert collect_sorted_tuples(read_ticket_csv(spark, str(tmp_path))) == [
        (text,) * 4 for text in sorted(texts)
    ]


def test_readers_see_only_latest_committed_version(spark, tmp_path):
    with pytest.raises(Refused):
        read_ticket_csv(spark, str(tmp_path))
    for ticket_id in (1, 2):
        write_ticket_csv(create_df(spark, TICKETS, [ticket(ticket_id)]), str(tmp_path))
    failing_df = (
        create_df(spark, TICKETS, [ticket(3)])
        .repartition(1)
        .withColumn("text", F.raise_error("broken off"))
    )
    with pytest.raises(Exception, match="broken off"):
        write_ticket_csv(failing_df, str(tmp_path))
    assert collect_sorted_tuples(read_ticket_csv(spark, str(tmp_path)), "text") == [
        ("ticket 2",)
    ]
    assert collect_sorted_tuples(
        spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True), "text"
    ) == [("ticket 2",)]
