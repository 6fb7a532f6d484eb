from tests.llm.brute_force import mark_repeated_ngrams, longest_repeat, words_of
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    overlapping_texts,
    generate_text,
    read_sample_texts,
)
from ticketmill.llm import queries
from ticketmill.llm.quality_rules import apply_quality_rules, drop_low_quality


def measures(text: str | None) -> dict:
    words = tuple(words_of(text))
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    n_dup_3gram_words, n_dup_10gram_words = (
        sum(mark_repeated_ngrams([words], n)[0]) for n in (3, 10)
    )
    base_failed = len(words) < 50 or 2 * n_dup_3gram_words > len(words)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_dup_3gram_words,
        "base_failed": base_failed,
        "kept": not base_failed
        and 5 * n_dup_10gram_words <= 2 * len(words)
        and longest_repeat(words) <= 200,
        "covered_fraction": n_dup_10gram_words / max(len(words), 1),
        "longest_repeat": longest_repeat(words),
    }


def test_matches_brute_force(spark):
    texts = overlapping_texts()
    assert collect_sorted_by_id(
        apply_quality_rules(documents(spark, texts)), *measures("")
    ) == list(map(measures, texts))


def test_query_on_sample_data(spark, small):
    assert collect_sorted_by_id(
        queries.quality_rules(spark, small), *measures("")
    ) == list(map(measures, read_sample_texts(small)))


def test_thresholds_are_inclusive(spark):
    def make_text_with_repeat(n_repeated: int, n_unique: int) -> str:
        return f"{generate_text('twice', n_repeated)} {generate_text('once', n_unique)} {generate_text('twice', n_repeated)}"

    texts = [
        generate_text(0, 50),
        generate_text(0, 49),
        make_text_with_repeat(20, 60),
        make_text_with_repeat(20, 59),
    ]
    texts += [make_text_with_repeat(200, 2_000), make_text_with_repeat(201, 2_000)]
    assert sorted(
        row.doc_id for row in drop_low_quality(documents(spark, texts)).collect()
    ) == [0, 2, 4]


def test_filter_evaluates_udf_once_without_shuffle(spark, small, capsys):
    drop_low_quality(queries.read_table(spark, small, "documents")).explain()
    plan = capsys.readouterr().out
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
