"""Rule-based URL allowlisting and blocklisting, using only built-in Spark functions.

Patterns are matched against the URL with its scheme removed and its host lowercased. As in ad-block lists:

- a leading `||` anchors the pattern to the start of the host or of one of its labels;
- `*` matches any text, and `^` matches the end of the URL or one character other than an ASCII letter or digit;
- everything else matches literally.

For example, `||example.net/en/` matches that host and its subdomains where the path starts with `/en/`, and
`^casino^` matches that word anywhere. Each rule is indexed by its literal token that is least frequent in the URLs.
URLs are joined to rules on token, so each is tested against only a few regular expressions regardless of rule count.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.errors import Refused
from ticketmill.sources.scratch import materialize

_ALPHANUMERIC_CHARS = "A-Za-z0-9"
_RULE_TYPE = "struct<pattern:string,verdict:string,priority:int>"

# Added to every URL's tokens. Rules without a complete literal token are indexed by it.
_CATCH_ALL_TOKEN = ""


class UrlRule(NamedTuple):
    pattern: str
    verdict: str = "block"
    priority: int = 0


def create_rules_df(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Create a DataFrame from a few rules. For large rule sets, read a file with the same three columns instead."""
    literals = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules)).cast(
        f"array<{_RULE_TYPE}>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(literals))


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add `host`, `path`, the best matching rule's `pattern` and the `verdict` to `pages` (`page_id`, `url`).

    `rules` has the columns of `UrlRule`. Precedence goes to the highest priority, then the longest pattern,
    then `block`. If no rule matches, the pattern is null and the verdict is `default`. A rule with a null
    pattern never matches, and a null priority ranks lowest.

    The host runs from the first `://` to the next `/`, `?` or `#`, and the path from there to `?` or `#`. A URL that
    is null or lacks `://` is treated as empty. Null ids and duplicate rows are evaluated like any other row.
    """
    if default not in ("allow", "block"):
        raise Refused("The default verdict must be allow or block.")
    # The hashed id is only a salt, to avoid skew from very frequent URLs.
    salted_urls = pages.select(
        F.xxhash64("page_id").alias("spread"), _url_without_scheme().alias("address")
    )
    tokens = salted_urls.withColumn("token", F.explode(_url_tokens(F.col("address"))))
    matches = tokens.join(index_rules(rules, tokens), "token").filter(
        F.regexp_like("address", "regex")
    )
    precedence = F.struct("priority", F.length("pattern"), "verdict", "pattern")
    best_matches = matches.groupBy("spread", "address").agg(
        F.max(precedence).alias("winner")
    )

    base_pages = pages.drop("host", "path", "pattern", "verdict").alias("page")
    join_condition = (F.xxhash64("page.page_id") == F.col("found.spread")) & (
        _url_without_scheme() == F.col("found.address")
    )
    return base_pages.join(best_matches.alias("found"), join_condition, "left").select(
        "page.*",
        _host().alias("host"),
        F.regexp_extract(_after_host(), "^[^?#]*", 0).alias("path"),
        F.col("found.winner.pattern"),
        F.coalesce("found.winner.verdict", F.lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its `regex` and the `token` that serves as its join key.

    The result is materialized, so Spark decides whether to broadcast it based on its actual size.
    """
    rule_columns = list(UrlRule._fields)
    candidate_tokens = rules.filter("pattern IS NOT NULL").select(
        *rule_columns, F.explode(_literal_tokens()).alias("token")
    )
    frequencies = url_tokens.groupBy("token").agg(F.count("*").alias("urls"))
    sort_key = F.struct(F.coalesce("urls", F.lit(0)), -F.length("token"), "token")
    indexed_rules = (
        candidate_tokens.join(frequencies, "token", "left")
        .groupBy(*rule_columns)
        .agg(F.min(sort_key)["token"].alias("token"))
    )
    return materialize(indexed_rules.withColumn("regex", _rule_regex()), "url-rules")


def _extract_url_part(pattern: str) -> Column:
    return F.regexp_extract(
        F.coalesce(F.col("url").cast("string"), F.lit("")), pattern, 1
    )


def _host() -> Column:
    return F.translate(
        _extract_url_part("://([^/?#]*)"), ascii_uppercase, ascii_lowercase
    )


def _after_host() -> Column:
    return _extract_url_part("(?s)://[^/?#]*(.*)")


def _url_without_scheme() -> Column:
    return F.concat(_host(), _after_host())


def _url_tokens(url: Column) -> Column:
    return F.array_union(
        F.split(url, f"[^{_ALPHANUMERIC_CHARS}]+"), F.array(F.lit(_CATCH_ALL_TOKEN))
    )


def _literal_tokens() -> Column:
    """Extract tokens every matching URL must contain. Skip those at a wildcard or unanchored end, which may be partial."""
    boundary = f"[^{_ALPHANUMERIC_CHARS}*]"
    complete_tokens = F.regexp_extract_all(
        "pattern", F.lit(f"(?<={boundary})[{_ALPHANUMERIC_CHARS}]+(?={boundary})"), 0
    )
    return F.when(F.size(complete_tokens) > 0, complete_tokens).otherwise(
        F.array(F.lit(_CATCH_ALL_TOKEN))
    )


def _rule_regex() -> Column:
    body = F.regexp_replace(
        F.regexp_replace("pattern", r"^\|\|", ""), r"[\\.+?$|()\[\]{}]", r"\\$0"
    )
    body = F.replace(body, F.lit("^"), F.lit(rf"(?:[^{_ALPHANUMERIC_CHARS}]|\z)"))
    body = F.regexp_replace(body, r"\*+", ".*")
    anchor = F.when(F.col("pattern").startswith("||"), r"\A(?:[^/?#]*\.)?").otherwise(
        ""
    )
    return F.concat(F.lit("(?s)"), anchor, body)
