import os
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import apply_random_edits, create_documents_df, generate_text
from ticketmill.llm import presets


def test_pipeline_applies_all_stages(spark, tmp_path):
    book = generate_text("book", 100)
    book_texts = [
        book,
        book.replace(" ", "  "),
        apply_random_edits(book, 0, 1),
        "too short",
        "again and " * 60,
        generate_text("other", 100),
    ]
    web_texts = [generate_text(seed, 100) for seed in range(18)]
    rows = [
        (doc_id, text, "en", "src12" if doc_id < 6 else "src1")
        for doc_id, text in enumerate(book_texts + web_texts)
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    tokenized = corpus_pipeline.run(spark, str(tmp_path)).collect()

    # Mixing samples 16 rows from the 20 remaining documents. The two books miss their quota even with two epochs.
    assert Counter(row.doc_id for row in tokenized if row.source == "src12") == {
        1: 2,
        5: 2,
    }
    assert (
        len({row.doc_id for row in tokenized if row.source == "src1"})
        == len(tokenized) - 4
        == 12
    )
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], presets.TOKENIZER_FILE)
    )
    for row in tokenized:
        assert (
            row.token_ids
            == reference_tokenizer.encode(
                rows[row.doc_id][1], add_special_tokens=False
            ).ids
        )
