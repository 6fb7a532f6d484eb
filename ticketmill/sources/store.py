"""Transactional storage for a directory of Parquet tables.

Plain Parquet supports neither row updates nor atomic multi-table writes, and the jobs need both: a reload must
delete old results and tickets atomically, and a stream must commit a batch ID with its rows. Data files are
therefore immutable. Spark writes a new directory, and a versioned JSON commit file then lists the directories
that make up each table. Individual files are listed only when their directory was partially rewritten.

    <root>/data/<table>/<write>/[<partition>/]part-*.parquet
    <root>/commits/0000000007.json

A job that fails before committing has no visible effect, and a DataFrame read earlier keeps its snapshot.
Concurrent writes from separate applications are safe only if renames never overwrite, as on HDFS.
"""

import json
import re
import threading
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.errors import WriteConflictError
from ticketmill.sizing import KeySet
from ticketmill.sources.files import (
    Location,
    ManagedFolder,
    canonical_uri,
    observe_metrics,
)
from ticketmill.sources.scratch import materialize
from ticketmill.sources.tables import Table

type Transform = Callable[[DataFrame], DataFrame]

# Marker that changes whenever the store is cleared. IDs are not comparable across generations.
GENERATION = "generation"

_COMMIT_FILE_PATTERN = re.compile(r"(\d+)\.json")

_commit_lock = threading.Lock()


@dataclass(frozen=True)
class Commit:
    """A snapshot of each table's data paths and the jobs' progress markers.

    Paths inside the store are serialized relative to its root, so that the store can be moved or copied.
    """

    version: int = 0
    paths: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, int | None] = field(default_factory=dict)

    def to_json(self, root: str) -> str:
        paths = {
            name: [uri.removeprefix(f"{root}/") for uri in uris]
            for name, uris in self.paths.items()
        }
        return json.dumps(
            {"version": self.version, "files": paths, "marks": self.marks}
        )

    @classmethod
    def from_json(cls, text: str, root: str) -> "Commit":
        payload = json.loads(text)
        paths = {
            name: [
                f"{root}/{path}" if path.startswith("data/") else path
                for path in table_paths
            ]
            for name, table_paths in payload["files"].items()
        }
        return cls(payload["version"], paths, payload["marks"])


class Store:
    """The tables under `root`. Up to `few_files` files, a full table rewrite is cheaper than file pruning."""

    def __init__(self, spark: SparkSession, root: str, few_files: int = 16):
        self.spark = spark
        self.root = Location(spark, root)
        self.few_files = few_files
        self._known = Commit()

    def read(self, table: Table) -> DataFrame:
        """Read the table's latest snapshot, which is empty if the table was never written."""
        return table.read(self.spark, self.latest().paths.get(table.name, []))

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Stage changes and commit them atomically, unless the block raises."""
        txn = Transaction(self, self.latest())
        yield txn
        if txn.paths or txn.marks:
            with _commit_lock:
                self._commit(txn)

    def obsolete_folders(self) -> list[str]:
        """Return the data directories that no table references. They are safe to delete while no job is running."""
        in_use = {
            part
            for uris in self.latest().paths.values()
            for uri in uris
            for part in uri.split("/")
        }
        table_dirs = [
            self.root / f"data/{name}" for name in (self.root / "data").names()
        ]
        return [
            (parent / name).path
            for parent in table_dirs
            for name in parent.names()
            if name not in in_use
        ]

    def latest(self) -> Commit:
        version = self._known.version or self._highest_listed_version()
        while self._commit_file(version + 1).exists():
            version += 1
        if version != self._known.version:
            self._known = Commit.from_json(
                self._commit_file(version).read_text(), self.root.uri
            )
        return self._known

    def _highest_listed_version(self) -> int:
        matches = map(_COMMIT_FILE_PATTERN.fullmatch, (self.root / "commits").names())
        return max((int(match[1]) for match in matches if match), default=0)

    def _commit_file(self, version: int) -> Location:
        return self.root / f"commits/{version:010d}.json"

    def _commit(self, txn: "Transaction") -> None:
        latest = self.latest()
        conflicts = [
            name
            for name in txn.used
            if latest.paths.get(name) != txn.base.paths.get(name)
        ]
        if conflicts:
            raise WriteConflictError(
                f"Another job changed {', '.join(sorted(conflicts))} in {self.root.path}."
            )
        commit = Commit(
            latest.version + 1, latest.paths | txn.paths, latest.marks | txn.marks
        )
        try:
            self._commit_file(commit.version).create_text(commit.to_json(self.root.uri))
        except FileExistsError:
            if self.latest().version < commit.version:
                raise
            self._commit(txn)


class Transaction:
    """A set of changes committed atomically. Reads within the transaction see its uncommitted writes."""

    def __init__(self, store: Store, base: Commit):
        self.store = store
        self.base = base
        self.paths: dict[str, list[str]] = {}
        self.marks: dict[str, int | None] = {}
        self.used: set[str] = set()

    def read(self, table: Table, exclude_paths: Collection[str] = ()) -> DataFrame:
        """Read the table. Excluding an earlier snapshot's paths still returns every row added since then."""
        return table.read(
            self.store.spark,
            [path for path in self.paths_of(table) if path not in exclude_paths],
        )

    def paths_of(self, table: Table) -> list[str]:
        self.used.add(table.name)
        return self.paths.get(table.name, self.base.paths.get(table.name, []))

    def highest_id(self, table: Table) -> int:
        """Return the table's `id` high-water mark, or 0. Once computed, it is maintained on every write."""
        marker_key = f"{table.name}/top_id"
        if self.paths_of(table) and self.mark(marker_key) is None:
            self.marks[marker_key] = self.read(table).agg(F.max("id")).first()[0]
        return self.mark(marker_key) or 0

    def mark(self, name: str) -> int | None:
        return self.marks.get(name, self.base.marks.get(name))

    def adopt(self, table: Table, uris: Sequence[str]) -> None:
        """Register existing Parquet files or directories in place as a new table's data. They are never modified."""
        self.paths[table.name] = self.paths_of(table) + list(uris)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows and return them as written. An empty DataFrame is a no-op."""
        folder = ManagedFolder(
            self.store.root / f"data/{table.name}",
            table.folder_prefix(self.base.version + 1),
        )
        max_id = self.mark(f"{table.name}/top_id")
        new_max_id = F.max(
            F.lit(None) if max_id is None else F.greatest("id", F.lit(max_id))
        )
        df, observation = observe_metrics(
            table.conform(df), count=F.count("*"), top=new_max_id
        )
        table.write(df, folder)
        if not observation.get["count"]:
            folder.remove()
            return table.empty(self.store.spark)
        self.marks[f"{table.name}/top_id"] = observation.get["top"]
        self.paths[table.name] = [*self.paths_of(table), folder.uri]
        return table.read(self.store.spark, [folder.uri])

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table and return the new rows as written."""
        return self._swap(table, self.paths_of(table), df)

    def clear_all(self) -> None:
        """Truncate every table and start a new `GENERATION`. Only streaming batch markers are preserved."""
        cleared_markers = dict.fromkeys(
            name for name in self.base.marks if not name.startswith("streams/")
        )
        self.marks = cleared_markers | {GENERATION: self.base.version + 1}
        self.paths = {name: [] for name in self.base.paths | self.paths}
        self.used.update(self.paths)

    def update(self, table: Table, find: Transform, edit: Transform) -> None:
        """Rewrite the files containing rows matched by `find`, applying `edit` to their contents.

        `edit` receives every row in those files and must pass unaffected rows through unchanged.
        """
        if paths := (
            self.paths_of(table)
            if self._is_small(table)
            else self._files_holding(table, find)
        ):
            self._swap(table, paths, edit(table.read(self.store.spark, paths)))

    def merge(
        self,
        table: Table,
        source_df: DataFrame,
        resolve: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace the files that may share a key with `source_df` with `resolve(existing rows, source_df)`.

        Large tables are written in key order, so that later updates to nearby keys touch few files.
        """
        if self._is_small(table):
            self.replace(table, resolve(self.read(table), source_df))
            return
        source_df = materialize(source_df, "changes")
        leading_key = table.key[0]
        files = self._files_holding(
            table, lambda df: KeySet(source_df, leading_key).find(df, leading_key)
        )
        self._swap(
            table,
            files,
            resolve(table.read(self.store.spark, files), source_df).orderBy(*table.key),
        )

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key. Keys in `df` must be unique."""

        def overwrite_by_key(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            return target_df.join(source_df, list(table.key), "left_anti").unionByName(
                source_df
            )

        self.merge(table, table.conform(df), overwrite_by_key)

    def accumulate(self, table: Table, df: DataFrame, aggregate: Transform) -> None:
        """Aggregate rows into the table. `aggregate` reduces existing and new rows to one row per key."""
        self.merge(
            table,
            table.conform(df),
            lambda target_df, source_df: aggregate(target_df.unionByName(source_df)),
        )

    def _is_small(self, table: Table) -> bool:
        max_files = self.store.few_files
        return (
            len(self.paths_of(table)) <= max_files
            and len(self.read(table).inputFiles()) <= max_files
        )

    def _files_holding(self, table: Table, find: Transform) -> list[str]:
        with_path_df = table.read(
            self.store.spark, self.paths_of(table), "_metadata.file_path AS _file"
        )
        return sorted(
            canonical_uri(row[0])
            for row in find(with_path_df).select("_file").distinct().collect()
        )

    def _swap(self, table: Table, old_paths: Sequence[str], df: DataFrame) -> DataFrame:
        removed = set(old_paths)
        remaining = set(self.paths_of(table)) - removed
        affected_dirs = remaining & {
            file.rsplit("/", depth)[0]
            for file in removed
            for depth in range(file.count("/"))
        }
        retained = (
            set(
                map(
                    canonical_uri,
                    table.read(self.store.spark, list(affected_dirs)).inputFiles(),
                )
            )
            - removed
        )
        self.paths[table.name] = sorted(remaining - affected_dirs | retained)
        return self.append(table, df)
