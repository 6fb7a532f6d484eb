from itertools import compress

import pytest

from tests.llm.brute_force import (
    digest,
    mask_to_spans,
    words_of,
    mark_previously_seen_ngrams,
)
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    create_documents_df,
    overlapping_texts,
    read_sample_texts,
)
from ticketmill.llm import queries
from ticketmill.llm.substring_dedup import remove_repeated_passages


def get_unmasked_words(text: str | None, mask: bytearray) -> list[str]:
    return list(compress(words_of(text), (not is_masked for is_masked in mask)))


@pytest.mark.parametrize("window", [1, 20])
def test_matches_brute_force(spark, window):
    texts = overlapping_texts()
    deduped_df = remove_repeated_passages(
        documents(spark, texts), window, windows_per_bucket=8_000
    )
    rows = collect_sorted_by_id(
        deduped_df, "removed_spans", "n_words", "n_removed", "kept_text"
    )
    for row, text, mask in zip(
        rows, texts, mark_previously_seen_ngrams(texts, window), strict=True
    ):
        assert words_of(row.pop("kept_text")) == get_unmasked_words(text, mask)
        assert row == {
            "removed_spans": mask_to_spans(mask),
            "n_words": len(mask),
            "n_removed": sum(mask),
        }


def test_keeps_passage_in_lowest_doc_id_and_preserves_whitespace(spark):
    docs = create_documents_df(
        spark,
        [(2**62, " x\ta b\nc  y\n"), (-7, "a b c"), (None, "a b c z"), (-7, "a b c")],
    )
    rows = collect_sorted_by_id(remove_repeated_passages(docs, window=3), "kept_text")
    assert [row["kept_text"] for row in rows] == ["a b c", " x\ty\n", "z"]


def test_query_on_sample_data(spark, small):
    texts = read_sample_texts(small)
    expected = [
        {
            "n_words": len(mask),
            "n_removed": sum(mask),
            "kept_sha256": digest(" ".join(get_unmasked_words(text, mask))),
        }
        for text, mask in zip(texts, mark_previously_seen_ngrams(texts, 20))
    ]
    assert (
        collect_sorted_by_id(queries.substring_dedup(spark, small), *expected[0])
        == expected
    )
