"""Sampling of a training mixture with target weights per domain, language and source."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import inf

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ticketmill.errors import Refused
from ticketmill.functions.columns import lookup
from ticketmill.functions.hashing import random_key
from ticketmill.llm.corpus import Corpus, map_texts, workspace
from ticketmill.sources.scratch import materialize
from ticketmill.vocabulary import DEFAULT_SEED, UNKNOWN

HIERARCHY_COLUMNS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings. `weights` maps a level of `HIERARCHY_COLUMNS` to node weights, relative to siblings.

    Unlisted nodes have weight 1, and weight 0 excludes a node. `domain_of` maps sources to domains. The budget
    is `budget_tokens` if set, otherwise `budget_share` of all tokens. No leaf is read more than `max_epochs`
    times. Each leaf is hashed into `shards` shards, which are aggregated and sorted independently; increase
    this if one source has billions of documents. Like `seed`, the shard count affects which rows are sampled.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    domain_of: Mapping[str, str] = field(default_factory=dict)
    budget_tokens: int | None = None
    budget_share: float = 1.0
    max_epochs: int = 1
    shards: int = 256
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not set(self.weights) <= set(HIERARCHY_COLUMNS):
            raise Refused(f"Weights can be given for {', '.join(HIERARCHY_COLUMNS)}.")
        all_weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if not all(
            0 <= value < inf
            for value in (*all_weights, self.budget_tokens or 0, self.budget_share)
        ):
            raise Refused("Weights and the budget must be finite and not negative.")
        if min(self.max_epochs, self.shards) < 1:
            raise Refused("There must be at least one epoch and one shard.")


def mix_sources(
    docs: DataFrame, config: MixtureConfig, tokens_column: str | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, adding `domain`, `n_tokens` and a zero-based `epoch`.

    `docs` must also have `lang` and `source` columns. Each leaf of the hierarchy is read epoch by epoch, in a
    different seeded order each time, until its budget from `plan_budgets` is met. The document that reaches the
    budget is included in full. Token counts come from `tokens_column` if given, and are word counts otherwise.

    A null language or source, and the domain of an unmapped source, become 'unknown'. Documents without tokens,
    such as null or empty texts, are never sampled. See `Corpus` for the handling of null and duplicate ids.
    """
    corpus = Corpus(docs)
    return corpus.attach(_draw_samples(corpus, config, tokens_column), "inner")


def sample_documents(
    docs: DataFrame, config: MixtureConfig, tokens_column: str | None = None
) -> DataFrame:
    """Return the same rows as `mix_sources`, with only the input columns."""
    corpus = Corpus(docs)
    return corpus.attach(
        _draw_samples(corpus, config, tokens_column).select("key"), "inner"
    )


def plan_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate a token `budget` to each eligible leaf. `leaves` must have `HIERARCHY_COLUMNS` and `tokens`.

    Capacities are summed bottom-up and budgets are allocated top-down. A node's shortfall is redistributed to
    its siblings first, and only the remainder goes to its parent's siblings. The budgets sum exactly to the
    configured budget, or to the total capacity if that is smaller.
    """
    budget = config.budget_tokens
    if budget is None:
        budget = round(
            config.budget_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
        )

    def apply_weights(nodes: DataFrame, level: str) -> DataFrame:
        weight = F.coalesce(
            lookup(config.weights.get(level, {}), level, "double"), F.lit(1.0)
        )
        return nodes.withColumn("weight", weight).filter("weight > 0 AND capacity > 0")

    capacity = F.sum("capacity").alias("capacity")
    sources = apply_weights(
        leaves.withColumn("capacity", F.col("tokens") * config.max_epochs), "source"
    )
    languages = apply_weights(sources.groupBy("domain", "lang").agg(capacity), "lang")
    domains = apply_weights(languages.groupBy("domain").agg(capacity), "domain")

    allocated = _allocate_budget(
        domains.withColumn("budget", F.lit(budget).cast("bigint")), []
    )
    for parent_keys, children in (
        (["domain"], languages),
        (["domain", "lang"], sources),
    ):
        allocated = _allocate_budget(
            children.join(allocated.select(*parent_keys, "budget"), parent_keys),
            parent_keys,
        )
    return allocated.select(*HIERARCHY_COLUMNS, "tokens", "budget")


def _allocate_budget(nodes: DataFrame, parent_keys: Sequence[str]) -> DataFrame:
    """Replace the parent's `budget` with each node's share of it, using weighted water-filling.

    Siblings are ordered by capacity / weight. A node is exhausted if its weighted share of the remaining budget
    reaches its capacity. The other nodes split the remainder by weight, with rounding that preserves the total.
    """
    siblings = Window.partitionBy(*parent_keys)
    fill_order = siblings.orderBy(
        F.col("capacity") / F.col("weight"), HIERARCHY_COLUMNS[len(parent_keys)]
    )
    weight_left = F.sum("weight").over(siblings) - _exclusive_running_sum(
        "weight", fill_order
    )
    budget_left = F.col("budget") - _exclusive_running_sum("capacity", fill_order)
    exhausted = F.col("exhausted")
    remainder = F.col("budget") - F.sum(
        F.when(exhausted, F.col("capacity")).otherwise(0)
    ).over(siblings)
    cumulative_share = F.floor(
        remainder * F.try_divide("open_weight", F.max("open_weight").over(siblings))
    )
    share = F.least(F.col("dealt") - F.lag("dealt", 1, 0).over(fill_order), "capacity")
    return (
        nodes.withColumn(
            "exhausted",
            F.col("capacity") * weight_left <= budget_left * F.col("weight"),
        )
        .withColumn(
            "open_weight",
            F.sum(F.when(exhausted, 0.0).otherwise(F.col("weight"))).over(fill_order),
        )
        .withColumn("dealt", cumulative_share)
        .withColumn("budget", F.when(exhausted, F.col("capacity")).otherwise(share))
    )


def _draw_samples(
    corpus: Corpus, config: MixtureConfig, tokens_column: str | None
) -> DataFrame:
    """Sample each leaf up to its budget, using seeded orderings of its shards and of the documents in each."""

    def last_epoch_window(id_column: str, *partition_keys: str) -> WindowSpec:
        return Window.partitionBy(*HIERARCHY_COLUMNS, *partition_keys).orderBy(
            random_key(config.seed, "order", "full_epochs", id_column), id_column
        )

    with workspace(corpus.spark, "mixture") as persist_result:
        token_counts = materialize(
            _count_tokens(corpus, config, tokens_column), "token-counts"
        )
        shards = materialize(
            token_counts.groupBy(*HIERARCHY_COLUMNS, "shard").agg(
                F.sum("n_tokens").alias("in_shard")
            ),
            "shards",
        )
        leaves = materialize(
            shards.groupBy(*HIERARCHY_COLUMNS).agg(F.sum("in_shard").alias("tokens")),
            "leaves",
        )
        leaf_budgets = materialize(plan_budgets(leaves, config), "budgets")

        budget_left = F.col("budget") % F.col("tokens") - _exclusive_running_sum(
            "in_shard", last_epoch_window("shard")
        )
        shard_budgets = shards.join(leaf_budgets, list(HIERARCHY_COLUMNS)).withColumn(
            "full_epochs", F.expr("budget div tokens")
        )
        shard_budgets = shard_budgets.select(
            *HIERARCHY_COLUMNS, "shard", "full_epochs", budget_left.alias("room")
        )
        in_partial_epoch = _exclusive_running_sum(
            "n_tokens", last_epoch_window("key", "shard")
        ) < F.col("room")
        epochs = F.col("full_epochs") + in_partial_epoch.cast("int")
        sampled = (
            token_counts.join(shard_budgets, [*HIERARCHY_COLUMNS, "shard"])
            .withColumn("epochs", epochs.cast("int"))
            .filter("epochs > 0")
        )
        epoch = F.explode(F.sequence(F.lit(0), F.col("epochs") - 1))
        return persist_result(
            sampled.select("key", "domain", "n_tokens", epoch.alias("epoch"))
        )


def _count_tokens(
    corpus: Corpus, config: MixtureConfig, tokens_column: str | None
) -> DataFrame:
    leaf_keys = [
        F.coalesce(corpus.column(name).cast("string"), F.lit(UNKNOWN)).alias(name)
        for name in ("lang", "source")
    ]
    if tokens_column is None:
        texts = corpus.rows.select("key", *leaf_keys, corpus.text.alias("text"))
        counts = map_texts(
            texts, lambda texts: {"n_tokens": texts.words().counts}, "n_tokens bigint"
        ).drop("text")
    else:
        counts = corpus.rows.select(
            "key",
            *leaf_keys,
            corpus.column(tokens_column).cast("bigint").alias("n_tokens"),
        )
    domain = F.coalesce(lookup(config.domain_of, "source"), F.lit(UNKNOWN))
    shard = F.pmod(random_key(config.seed, "shard", "key"), F.lit(config.shards))
    return counts.filter("n_tokens > 0").withColumns({"domain": domain, "shard": shard})


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        column
    )
