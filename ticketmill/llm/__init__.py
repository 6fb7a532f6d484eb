"""Corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

All operators take a DataFrame with an integer `doc_id` and a string `text`, and follow these conventions:

- Null text is treated as empty. Texts are always processed in full, and empty input produces empty output.
- A word is a sequence of characters other than the space and U+0009 to U+000D.
- Other columns are passed through, unless overwritten by a result column of the same name.
- Row-wise operators return one row per input row, regardless of its id.
- Cross-document operators return one row per document; see `corpus.Corpus` for null and duplicate id handling.

Nothing else in the library depends on this package.
"""
