import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.corpora import create_documents_df, overlapping_texts, generate_text
from tests.sql_check import assert_matches_sql
from ticketmill.llm import queries, queries_sql
from ticketmill.llm.exact_dedup import mark_copies


def test_query_matches_reference_sql(spark, small):
    assert_matches_sql(
        queries.exact_dedup(spark, small).toArrow(), queries_sql.EXACT_DEDUP, small
    )


def test_distinguishes_texts_at_each_refinement_step(spark, tmp_path):
    prefix = generate_text("opening", 200)
    texts = [
        *overlapping_texts(),
        "abc",
        "abd",
        "a bc",
        "ab c",
        "é\n",
        "é ",
        "a\u00a0bc",
    ]
    texts += [f"{prefix} left", f"{prefix} lift", f"{prefix}left", *["hot"] * 60]
    pq.write_table(
        pa.table({"doc_id": range(len(texts), 0, -1), "text": texts}),
        tmp_path / "documents.parquet",
    )
    assert_matches_sql(
        queries.exact_dedup(spark, str(tmp_path)).toArrow(),
        queries_sql.EXACT_DEDUP,
        tmp_path,
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    docs = create_documents_df(
        spark,
        [(1, "a b"), (1, "a b"), (1, "other"), (None, "a  b"), (None, "ab"), (2, "ab")],
    )
    marked = (
        mark_copies(docs)
        .select("doc_id", "text", "keep_id", "group_size", "kept")
        .collect()
    )
    assert sorted(map(tuple, marked), key=str) == [
        (1, "a b", None, 4, False),
        (1, "other", 1, 1, True),
        (2, "ab", None, 4, False),
        (None, "a  b", None, 4, True),
        (None, "ab", None, 4, False),
    ]
