"""Default settings for the built-in queries and the corpus pipeline."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

from ticketmill.errors import Refused
from ticketmill.llm.bpe import Codec
from ticketmill.llm.mixing import MixtureConfig
from ticketmill.llm.url_filter import UrlRule

# Allow and block rules for whole sites and site sections. These take priority over the keyword rules.
SITE_RULES = (
    UrlRule("||net/", "block", 1),
    UrlRule("||example.net/en/", "allow", 1),
    UrlRule("||example.com/de/", "block", 1),
    UrlRule("||org/fr/", "allow", 1),
)

# Block gambling, pharma spam and adult sites, ads, link farms, and pages with no original content.
KEYWORD_RULES = (
    UrlRule("||casino^"),
    UrlRule("^casino^"),
    UrlRule("-bets."),
    UrlRule("-pills."),
    UrlRule("||adult^"),
    UrlRule("||porn^"),
    UrlRule("^xxx^"),
    UrlRule("||ads^"),
    UrlRule("/ads/"),
    UrlRule("/banner/*.gif^"),
    UrlRule("||spam^"),
    UrlRule("/wp-login.php^"),
    UrlRule("^sessionid="),
)

URL_RULES = SITE_RULES + KEYWORD_RULES

# Sample 80% of the corpus's tokens in at most two epochs, upweighting curated sources and lower-resource languages.
MIXTURE = MixtureConfig(
    domain_of={
        f"src{source_id}": domain
        for domain, source_ids in {
            "web": range(12),
            "books": range(12, 17),
            "science": range(17, 20),
        }.items()
        for source_id in source_ids
    },
    weights={
        "domain": {"web": 10, "books": 6, "science": 4},
        "lang": {"en": 8, "de": 4, "fr": 4, "es": 4},
        "source": {"src0": 3},
    },
    budget_share=0.8,
    max_epochs=2,
)

# Minimum quality score (the expected fraction of bytes in good lines) for a document to pass.
MIN_QUALITY = 0.3

TOKENIZER_FILE = "word_bpe_49k.json"


def load_word_codec(spark: SparkSession, tokenizer_dir: str | None = None) -> Codec:
    """Load the BPE tokenizer with end-of-word markers from a local directory, by default $TOKENIZER_DIR."""
    directory = tokenizer_dir or os.getenv("TOKENIZER_DIR")
    if not directory:
        raise Refused(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}.")
    return Codec.from_file(
        spark, f"file://{Path(directory, TOKENIZER_FILE).absolute()}"
    )
