import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.sql_check import assert_matches_sql
from ticketmill.llm import queries, queries_sql
from ticketmill.llm.url_filter import UrlRule, filter_urls, index_rules, create_rules_df

# Synthetic test URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://NET/",
    "http://example.net",
    "http://example.net?x=/en/",
    "HTTP://WWW.Example.NET/en/a?b#c",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "http://example.net:8080/en/",
    "http://example.net.example.org/fr/",
    "http://internet/x.net/",
    "http://a.org/?next=http://example.com/de/",
    "http://ÄBC.org/fr/\nsecond line#",
    "http://casino.org/fr/",
    "http://casino.org/de/",
    "http://casinos.org/de/",
    "http://a.org/" + "long/" * 20_000 + "banner/x.gif",
]


def create_pages_df(spark, urls):
    return spark.createDataFrame(pa.table({"page_id": range(len(urls)), "url": urls}))


def test_query_matches_reference_sql(spark, medium):
    assert_matches_sql(
        queries.url_filter(spark, medium).toArrow(), queries_sql.URL_FILTER, medium
    )


def test_edge_case_urls_with_null_and_duplicate_ids(spark, tmp_path):
    pages = {
        "page_id": [1, None, 1] * len(EDGE_CASE_URLS),
        "url": [url for url in EDGE_CASE_URLS for _ in range(3)],
    }
    conflicting_columns = dict.fromkeys(
        ["host", "verdict", "token", "address", "spread", "winner"], pages["page_id"]
    )
    pq.write_table(pa.table(pages | conflicting_columns), tmp_path / "pages.parquet")
    assert_matches_sql(
        queries.url_filter(spark, str(tmp_path)).toArrow(),
        queries_sql.URL_FILTER,
        tmp_path,
    )


def test_applies_rules_without_complete_token(spark):
    rules = create_rules_df(
        spark,
        [
            UrlRule("rack"),
            UrlRule("/a*z/"),
            UrlRule("(x)+$"),
            UrlRule("racks", "allow"),
        ],
    )
    urls = ["x://h/tracker", "x://h/tracks", "x://h/abcz/", "x://h/(x)+$", "x://h/xx"]
    verdicts_df = filter_urls(create_pages_df(spark, urls), rules).orderBy("page_id")
    assert [row.verdict for row in verdicts_df.collect()] == [
        "block",
        "allow",
        "block",
        "block",
        "allow",
    ]


def test_indexes_rule_by_rarest_complete_token(spark):
    tokens = spark.createDataFrame(
        pa.table({"token": ["example"] * 9 + ["net"] * 2 + ["en"] * 5})
    )
    index = index_rules(
        create_rules_df(
            spark, [UrlRule("||example.net/en/"), UrlRule("/en/ra*/example/re")]
        ),
        tokens,
    )
    assert dict(index.select("pattern", "token").collect()) == {
        "||example.net/en/": "net",
        "/en/ra*/example/re": "en",
    }


def test_large_rule_set_avoids_python_udfs_and_nested_loop_joins(
    spark, as_if_large, capsys
):
    pattern = F.format_string("||site%d.example.com/", F.col("id") * 2)
    rules = (
        spark.range(20_000)
        .select(pattern, F.lit("block"), F.lit(0))
        .toDF(*UrlRule._fields)
    )
    verdicts_df = filter_urls(
        create_pages_df(
            spark, [f"https://www.site{i}.example.com/" for i in range(1_000)]
        ),
        rules,
    )
    assert sorted(
        row.page_id for row in verdicts_df.filter("verdict = 'block'").collect()
    ) == list(range(0, 1_000, 2))
    verdicts_df.explain()
    assert not re.search("Python|InArrow|NestedLoop|Cartesian", capsys.readouterr().out)


def test_handles_empty_rules_and_empty_pages(spark):
    pages = create_pages_df(spark, ["http://a.net/"])
    assert (
        filter_urls(pages, create_rules_df(spark, []), default="block").first().verdict
        == "block"
    )
    assert (
        filter_urls(pages.limit(0), create_rules_df(spark, [UrlRule("||net/")])).count()
        == 0
    )
