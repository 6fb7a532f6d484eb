import math
import sys
import unicodedata
from datetime import date

import pyarrow as pa
import pytest

from tests.rows import make_timestamp
from ticketmill.functions import formats
from ticketmill.functions.columns import bucket_index
from ticketmill.functions.dates import HOUR, floor_time, utc_date, utc_monday
from ticketmill.functions.hashing import digest, random_order
from ticketmill.functions.strict_json import is_object, get_json_field
from ticketmill.functions.text import casefold, strip


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression over a `value` column built from the inputs, in order."""

    def evaluate_expression(expression, inputs: list) -> list:
        return (
            spark.createDataFrame(pa.table({"value": inputs}))
            .select(expression)
            .toArrow()[0]
            .to_pylist()
        )

    return evaluate_expression


def test_casefold_matches_python_for_all_characters(evaluate):
    assigned_chars = [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        "".join(assigned_chars[start : start + 40])
        for start in range(0, len(assigned_chars), 40)
    ]
    texts += ["ΟΔΟΣ ΟΔΟΣ", "Straße ẞ", "ıIİi", "\u212a", "", "Plain ASCII"]
    assert evaluate(casefold("value"), texts) == [text.casefold() for text in texts]


def test_strip_matches_python(evaluate):
    texts = [
        f"{chr(codepoint)} a{chr(codepoint)}b {chr(codepoint)}"
        for codepoint in [*range(0x3100), 0xFEFF]
    ]
    assert evaluate(strip("value"), texts) == [text.strip() for text in texts]


def test_bucket_index_is_exact_at_boundaries(evaluate):
    values = [
        math.nextafter(step / 20, toward)
        for step in range(21)
        for toward in (-1, step / 20, 2)
    ]
    values += [-7.0, 85.0, math.inf, -math.inf]
    expected = [sum(step / 20 <= value for step in range(21)) - 1 for value in values]
    assert evaluate(bucket_index("value", 20), [*values, None]) == [*expected, None]


def test_date_functions_use_utc_regardless_of_session_timezone(evaluate):
    timestamps = [
        make_timestamp(microseconds=-1),
        make_timestamp(minutes=90),
        make_timestamp(days=-20_151, hours=23),
    ]
    assert evaluate(utc_date("value"), timestamps) == [
        date(2025, 3, 2),
        date(2025, 3, 3),
        date(1969, 12, 31),
    ]
    assert evaluate(utc_monday("value"), timestamps) == [
        date(2025, 2, 24),
        date(2025, 3, 3),
        date(1969, 12, 29),
    ]
    assert evaluate(floor_time("value", HOUR), timestamps) == [
        make_timestamp(hours=-1),
        make_timestamp(hours=1),
        timestamps[2],
    ]


def test_accepts_only_a_single_valid_json_object(evaluate):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n']
    invalid = [
        "",
        "{} x",
        "{}{}",
        "{},{}",
        "{},1]",
        "{}]",
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        "[{}]",
        "1",
    ]
    assert evaluate(is_object(get_json_field("value")), valid + invalid) == [
        True
    ] * len(valid) + [False] * len(invalid)


def test_number_formats_round_half_to_even(evaluate):
    numbers = [0.125, 0.135, 0.1250000000004, 1234567.0, None, math.inf]
    assert evaluate(formats.fixed("value", 2), numbers) == [
        "0.12",
        "0.14",
        "0.12",
        "1234567.00",
        "nan",
        "inf",
    ]
    assert evaluate(formats.percent("value"), [0.1225, 0.0, None]) == [
        "12.2%",
        "0.0%",
        "nan%",
    ]
    assert evaluate(formats.dollars("value"), [0.0, 0.00015, None]) == [
        "$0.0000",
        "$0.0002",
        "$nan",
    ]


def test_hashes_distinguish_nulls_empty_strings_and_column_boundaries(spark):
    table = pa.table(
        {"a": [None, "", "x", "", None, "x"], "b": ["x", "x", "", "", None, None]}
    )
    for hash_expr in (digest("a", "b"), random_order(1, "test", "a", "b")):
        assert (
            spark.createDataFrame(table).select(hash_expr).distinct().count()
            == table.num_rows
        )
