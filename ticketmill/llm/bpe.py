"""Encode text to token ids with a byte-level BPE tokenizer, and decode ids back to text.

The `tokenizers` library is only used for normalization and pre-tokenization, as configured in the tokenizer file.
The BPE merges are applied by `merges.MergeTable`.
"""

import json
import re
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ticketmill.errors import Refused
from ticketmill.llm.corpus import positional_names, text_or_empty
from ticketmill.llm.merges import MergeTable
from ticketmill.llm.texts import Texts, list_column, pieces
from ticketmill.session import register_pickle_by_value
from ticketmill.sources.files import Location

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != 32
]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + index): byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}

# Added to a symbol's code point to mark the end of a word.
_WORD_END_OFFSET = 512


class Codec:
    """A byte-level BPE tokenizer with an optional end-of-word suffix, built from a tokenizer JSON string."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        _require_plain_bpe(spec)
        model = spec["model"]
        self._suffix = model["end_of_word_suffix"] or ""
        token_to_id = {
            self._spelt(token): token_id for token, token_id in model["vocab"].items()
        }
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        alphabet = [token for token in token_to_id if len(token) == 1]
        self._table = MergeTable(
            alphabet, (map(self._spelt, pair) for pair in merge_pairs)
        )
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._ids = np.array(
            [*map(token_to_id.get, self._table.spellings), *self._specials.values()],
            np.int32,
        )
        self._splitter = json.dumps(
            spec | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        )

        self._separator = b"" if spec["decoder"] else b" "
        id_to_bytes = {
            token_id: token.encode() for token, token_id in self._specials.items()
        }
        for token, token_id in model["vocab"].items():
            id_to_bytes.setdefault(
                token_id,
                (
                    bytes(map(_CHAR_TO_BYTE.get, token))
                    if spec["decoder"]
                    else token.encode()
                ),
            )
        self._decoded = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "Codec":
        """Load a tokenizer file. Executors don't need the file: the lookup tables are serialized with their tasks."""
        return cls(Location(spark, path).read_text())

    def encode(self, column: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
        """Yield the token ids of a text column, one slice of rows at a time. Each distinct chunk is encoded once."""
        parts = [
            (row_slice, *_split_into_chunks(texts))
            for row_slice, texts in pieces(column)
        ]
        dict_encoded = (
            pa.chunked_array([chunks for _, chunks, _ in parts], pa.binary())
            .dictionary_encode()
            .combine_chunks()
        )
        chunk_ids = self._encode_chunks(dict_encoded.dictionary)
        offset = 0
        for row_slice, chunks, bounds in parts:
            yield row_slice, _concat_list_groups(
                chunk_ids.take(dict_encoded.indices[offset : offset + len(chunks)]),
                bounds,
            )
            offset += len(chunks)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode lists of token ids to bytes, including special tokens. Null and unknown ids are skipped."""
        ids = ids.fill_null([])
        values = ids.flatten().fill_null(-1).to_numpy()
        bounds = ids.offsets.to_numpy()
        tokens = self._decoded.take(
            pa.array(values, mask=(values < 0) | (values >= len(self._decoded)))
        )
        bounds = bounds - bounds[0]
        bounds = bounds - np.searchsorted(np.flatnonzero(tokens.is_null()), bounds)
        return pc.binary_join(list_column(tokens.drop_null(), bounds), self._separator)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Split each chunk into special tokens and words, and encode each distinct word once."""
        tokenizer = Tokenizer.from_str(self._splitter)
        normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        special_to_index = {token: index for index, token in enumerate(self._specials)}
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted(special_to_index, key=len, reverse=True))) or '(?!)'})"
        )

        word_to_index: dict[str, int] = {}
        indices, bounds = array("i"), array("i", [0])
        for row_slice, _ in pieces(chunks):
            for chunk in chunks[row_slice].to_numpy(zero_copy_only=False):
                for part in special_pattern.split(chunk.decode(errors="replace")):
                    if part in special_to_index:
                        indices.append(special_to_index[part])
                        continue
                    for word, _ in pre_tokenize(normalize(part)):
                        indices.append(
                            word_to_index.setdefault(
                                word, len(special_to_index) + len(word_to_index)
                            )
                        )
                bounds.append(len(indices))
        return _concat_list_groups(
            self._encode_words(word_to_index).take(np.asarray(indices)),
            np.asarray(bounds),
        )

    def _encode_words(self, word_to_index: dict[str, int]) -> pa.Array:
        """Return the token ids of each special token, followed by those of each word in index order."""
        tokens = array("i", range(len(self._table.spellings), len(self._ids)))
        bounds = array("i", range(len(tokens) + 1))
        indices = array("i", range(len(tokens)))
        sorted_words = sorted(word_to_index)
        for encoding in self._table.encode_sorted(
            map(_mark_word_end, sorted_words) if self._suffix else sorted_words
        ):
            tokens.extend(encoding)
            bounds.append(len(tokens))
        indices.extend(map(word_to_index.get, sorted_words))
        return list_column(self._ids[np.asarray(tokens)], np.asarray(bounds)).take(
            np.argsort(indices)
        )

    def _spelt(self, token: str) -> str:
        return (
            _mark_word_end(token.removesuffix(self._suffix))
            if self._suffix and token.endswith(self._suffix)
            else token
        )


def encode_texts(docs: DataFrame, codec: Codec, round_trip: bool = False) -> DataFrame:
    """Add `token_ids` and `n_tokens` columns, plus `decoded_text` if `round_trip` is set.

    The ids exactly match those of the `tokenizers` library, without added special tokens, truncation or padding.
    A null or empty text has no ids and decodes to ''. Duplicate rows are preserved. No shuffle is needed.
    """
    register_pickle_by_value()
    added_schema = StructType.fromDDL(
        "token_ids array<int>, n_tokens bigint" + ", decoded_text string" * round_trip
    )
    passthrough = docs.drop(*added_schema.names)
    inputs = passthrough.select("*", text_or_empty()).toDF(
        *positional_names(passthrough.columns), "text"
    )
    schema = StructType(inputs.drop("text").schema.fields + added_schema.fields)
    encoded = inputs.mapInArrow(
        partial(_encode_batches, codec=codec, round_trip=round_trip), schema
    )
    return encoded.toDF(*passthrough.columns, *added_schema.names)


def decoded_text(token_ids: Column | str, codec: Codec) -> Column:
    """Decode a column of token ids to text. Null decodes to '', and invalid UTF-8 is replaced with U+FFFD."""
    register_pickle_by_value()

    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return F.make_valid_utf8(F.arrow_udf(decode, "binary")(token_ids).cast("string"))


def _encode_batches(
    batches: Iterator[pa.RecordBatch], codec: Codec, round_trip: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, ids in codec.encode(batch["text"]):
            encoded = (
                batch[row_slice].drop_columns("text").append_column("token_ids", ids)
            )
            encoded = encoded.append_column(
                "n_tokens", ids.value_lengths().cast(pa.int64())
            )
            yield (
                encoded.append_column(
                    "decoded_text", codec.decode(ids).cast(pa.string())
                )
                if round_trip
                else encoded
            )


def _split_into_chunks(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Split texts where whitespace follows a visible ASCII character. Return the chunks and each text's chunk offsets.

    No word, special token or composed character can span such a boundary.
    """
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[1:-1] = texts.is_space()[1:] & (texts.data[:-1] - np.uint8(33) < 94)
    is_boundary[texts.bounds] = True
    chunk_bounds = np.flatnonzero(is_boundary)
    return Texts(texts.data, chunk_bounds).to_arrow().cast(
        pa.binary()
    ), np.searchsorted(chunk_bounds, texts.bounds)


def _concat_list_groups(lists: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate each consecutive group of lists."""
    return list_column(lists.values, lists.offsets.to_numpy()[bounds])


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _WORD_END_OFFSET)


def _require_plain_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    decoder = spec["decoder"]
    last_pre_tokenizer = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if model.get("type") != "BPE" or {
        last_pre_tokenizer.get("type"),
        (decoder or last_pre_tokenizer).get("type"),
    } != {"ByteLevel"}:
        raise Refused("Only byte-level BPE tokenizers are supported.")
    unsupported_options = [
        (model, ("dropout", "continuing_subword_prefix", "ignore_merges")),
        (last_pre_tokenizer, ("add_prefix_space",)),
        *(
            (token, ("single_word", "lstrip", "rstrip", "normalized"))
            for token in spec["added_tokens"]
        ),
    ]
    if enabled := sorted(
        {
            name
            for section, names in unsupported_options
            for name in names
            if section.get(name)
        }
    ):
        raise Refused(f"Tokenizers that set {', '.join(enabled)} are not supported.")
