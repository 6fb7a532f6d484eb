import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.brute_force import digest
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    read_sample_texts,
)
from ticketmill.errors import Refused
from ticketmill.llm import queries
from ticketmill.llm.bpe import Codec, decoded_text, encode_texts
from ticketmill.llm.merges import MergeTable

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\x1c",
    "\u0301",
    "e",
    "'s",
    "'LL",
    "ΟΔΟΣ",
    "İ",
    "ﬁ",
    "12",
]
FRAGMENTS += ["<|endoftext|>", "</w>"]


def read_tokenizer_json(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[Codec, Tokenizer]:
    return Codec(read_tokenizer_json(request.param)), Tokenizer.from_str(
        read_tokenizer_json(request.param)
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6), max_size=12).map(
            "".join
        ),
        max_size=5,
    )
)
def test_token_ids_match_reference_tokenizer(both, texts):
    codec, reference = both
    ids = [
        row
        for _, chunk in codec.encode(pa.array(texts, pa.string()))
        for row in chunk.to_pylist()
    ]
    assert ids == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=12),
    st.lists(st.text("ab", max_size=25)),
)
def test_merge_table_matches_sequential_merges(index_pairs, words):
    tokens, merges = ["a", "b"], []
    for left_index, right_index in index_pairs:
        left, right = (
            tokens[left_index % len(tokens)],
            tokens[right_index % len(tokens)],
        )
        if left + right not in tokens and len(left + right) < 12:
            tokens.append(left + right)
            merges.append((left, right))

    def apply_merges(word: str) -> list[str]:
        delimited = "".join(f"<{letter}>" for letter in word)
        for left, right in merges:
            delimited = delimited.replace(f"<{left}><{right}>", f"<{left}{right}>")
        return delimited[1:-1].split("><") if word else []

    encodings = MergeTable(["a", "b"], merges).encode_sorted(sorted(words))
    assert [
        [tokens[token_id] for token_id in encoding] for encoding in encodings
    ] == list(map(apply_merges, sorted(words)))


def test_round_trip_of_edge_case_and_long_texts(spark, both):
    codec, reference = both
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 100_000,
        generate_text("long", 30_000),
        "<|startoftext|>It's<|endoftext|> <|ENDOFTEXT|>",
    ]
    encoded = encode_texts(documents(spark, texts), codec, round_trip=True)
    rows = collect_sorted_by_id(
        encoded.withColumn("again", decoded_text("token_ids", codec)),
        "token_ids",
        "decoded_text",
        "again",
    )
    for row, text in zip(rows, texts, strict=True):
        assert (
            row["token_ids"]
            == reference.encode(text or "", add_special_tokens=False).ids
        )
        assert (
            row["decoded_text"]
            == row["again"]
            == reference.decode(row["token_ids"], skip_special_tokens=False)
        )


def test_decode_handles_null_and_invalid_ids(spark, both):
    codec, reference = both
    ids = spark.createDataFrame(
        pa.table({"ids": [None, [], [64, None, -1, 10**6, 65], [127]]})
    )
    decoded = [row[0] for row in ids.select(decoded_text("ids", codec)).collect()]
    assert decoded == ["", "", reference.decode([64, 65]), reference.decode([127])]


def test_query_on_sample_data(spark, small):
    reference = Tokenizer.from_str(read_tokenizer_json("word_bpe_49k.json"))
    expected = [
        {
            "n_tokens": len(ids),
            "ids_sha256": digest(" ".join(map(str, ids))),
            "decoded_sha256": digest(reference.decode(ids, skip_special_tokens=False)),
        }
        for ids in (
            reference.encode(text, add_special_tokens=False).ids
            for text in read_sample_texts(small)
        )
    ]
    assert (
        collect_sorted_by_id(queries.bpe_round_trip(spark, small), *expected[0])
        == expected
    )


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(read_tokenizer_json("byte_bpe_50k.json"))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(Refused, match="add_prefix_space"):
        Codec(json.dumps(spec))
