"""Providers, prompt templates and cost profiles."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ticketmill import defaults
from ticketmill.errors import Refused
from ticketmill.functions.columns import ColumnOrName, zero_if_null
from ticketmill.sizing import collect_at_most
from ticketmill.sources.files import Location
from ticketmill.sources.tables import COST_PROFILES, PROMPT_TEMPLATES, PROVIDERS, Table
from ticketmill.vocabulary import (
    BOTH_VARIANTS,
    DEFAULT_COST_PROFILE,
    TEXT_PLACEHOLDER,
    VARIANTS,
)


@dataclass(frozen=True)
class Provider:
    """A chat completion service. `key_env` names the executor environment variable that holds its API key."""

    name: str
    base_url: str
    model: str
    key_env: str

    @property
    def url(self) -> str:
        return self.base_url.rstrip("/") + "/chat/completions"


@dataclass(frozen=True)
class Experiment:
    """A provider's model paired with a prompt variant."""

    provider: Provider
    variant: str
    template: str

    @property
    def key(self) -> dict[str, str]:
        return {
            "provider": self.provider.name,
            "model": self.provider.model,
            "variant": self.variant,
        }

    def owns_row(self) -> Column:
        """Return a predicate matching this experiment's rows. It can be null if the provider or model is null."""
        return (
            (F.col("provider") == self.provider.name)
            & (F.col("model") == self.provider.model)
            & (F.col("variant") == self.variant)
        )


def in_experiments(experiments: Sequence[Experiment]) -> Column:
    """Return a predicate that matches any of the experiments and can be pushed down to the Parquet scan."""
    return reduce(or_, (experiment.owns_row() for experiment in experiments))


@dataclass(frozen=True)
class CostProfile:
    """Prices in USD per 1,000 tokens."""

    name: str
    prompt_rate: float
    completion_rate: float

    def cost(
        self,
        prompt_tokens: ColumnOrName = "prompt_tokens",
        completion_tokens: ColumnOrName = "completion_tokens",
    ) -> Column:
        prompt_cost = zero_if_null(prompt_tokens) / 1000 * self.prompt_rate
        return (
            prompt_cost + zero_if_null(completion_tokens) / 1000 * self.completion_rate
        )


class Settings:
    """Settings tables, loaded lazily from `folder`. Missing tables fall back to defaults.

    A text file such as `zero_shot.txt` overrides that variant's template. Overrides are read from the `prompts`
    folder, which defaults to `folder`. A table with more than `max_entries` rows is treated as a
    misconfiguration and raises `Refused`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        prompts: str | None = None,
        max_entries: int = 1_000,
    ):
        self._spark = spark
        self._folder = folder
        self._prompts = prompts or folder
        self._max_entries = max_entries

    @cached_property
    def providers(self) -> dict[str, Provider]:
        rows = self._rows(PROVIDERS, defaults.PROVIDERS)
        return {name.lower(): Provider(name.lower(), *rest) for name, *rest in rows}

    @cached_property
    def templates(self) -> dict[str, str]:
        overrides = {}
        for variant in VARIANTS:
            if file := self._find(self._prompts, f"{variant}.txt"):
                overrides[variant] = file.read_text().removeprefix("\ufeff")
                if TEXT_PLACEHOLDER not in overrides[variant]:
                    raise Refused(f"{file.path} lacks the slot {TEXT_PLACEHOLDER}.")
        return dict(self._rows(PROMPT_TEMPLATES, defaults.PROMPT_TEMPLATES)) | overrides

    @cached_property
    def cost_profiles(self) -> dict[str, CostProfile]:
        return {
            row[0]: CostProfile(*row)
            for row in self._rows(COST_PROFILES, defaults.COST_PROFILES)
        }

    def provider(self, name: str) -> Provider:
        """Look up a provider by name (case-insensitive)."""
        return _lookup_setting("provider", name.lower(), self.providers)

    def cost_profile(self, name: str = DEFAULT_COST_PROFILE) -> CostProfile:
        return _lookup_setting("cost profile", name, self.cost_profiles)

    def experiments(
        self, provider: str | None = None, variant: str = BOTH_VARIANTS
    ) -> list[Experiment]:
        """Return the experiments for a provider and variant, defaulting to all providers and both variants."""
        providers = (
            self.providers.values() if provider is None else [self.provider(provider)]
        )
        variants = VARIANTS if variant == BOTH_VARIANTS else [variant]
        return [
            Experiment(
                selected_provider,
                name,
                _lookup_setting("variant", name, self.templates),
            )
            for selected_provider in providers
            for name in variants
        ]

    def _rows(self, table: Table, default: list[tuple]) -> list[tuple]:
        location = self._find(self._folder, f"{table.name}.parquet")
        if location is None:
            return default
        df = self._spark.read.schema(table.schema).parquet(location.pattern)
        return collect_at_most(df, self._max_entries, table.name)

    def _find(self, folder: str | None, name: str) -> Location | None:
        if folder is None:
            return None
        root = Location(self._spark, folder)
        if not root.exists():
            raise Refused(f"The settings folder {folder} does not exist.")
        return root / name if (root / name).exists() else None


def _lookup_setting[T](kind: str, name: str, choices: dict[str, T]) -> T:
    if name not in choices:
        raise Refused(
            f"Unknown {kind} {name!r}; choose from {', '.join(sorted(choices))}."
        )
    return choices[name]
