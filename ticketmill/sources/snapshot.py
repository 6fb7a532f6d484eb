"""A read-only view of a folder of tables.

The folder can contain one Parquet file or folder per table (named `<table>.parquet`), a store, or both.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ticketmill.errors import Refused
from ticketmill.settings import Settings
from ticketmill.sources import scratch
from ticketmill.sources.files import Location
from ticketmill.sources.store import Store
from ticketmill.sources.tables import MODEL_CALLS, RESULTS, TICKETS, Table


class Snapshot:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.settings = Settings(spark, folder)
        self._stored = Store(spark, folder).latest().paths

    def path_of(self, name: str) -> str:
        return (self.folder / f"{name}.parquet").pattern

    def has(self, table: Table) -> bool:
        return (
            table.name in self._stored
            or (self.folder / f"{table.name}.parquet").exists()
        )

    def uris_of(self, table: Table) -> list[str]:
        if not self.has(table):
            raise Refused(f"There is no table {table.name} in {self.folder.path}.")
        return self._stored.get(
            table.name, [(self.folder / f"{table.name}.parquet").uri]
        )

    def read(self, table: Table) -> DataFrame:
        return table.read(self.spark, self.uris_of(table))

    @cached_property
    def tickets(self) -> DataFrame:
        return self.read(TICKETS)

    @cached_property
    def results(self) -> DataFrame:
        return self.read(RESULTS)

    @cached_property
    def calls(self) -> DataFrame:
        return self.read(MODEL_CALLS)

    def trial_store(self, *tables: Table) -> Store:
        """Create a scratch store seeded with the given tables, for a trial run of a job. No data is copied."""
        store = Store(
            self.spark, scratch.new_scratch_location(self.spark, "store").path
        )
        with store.transaction() as transaction:
            for table in tables:
                transaction.adopt(table, self.uris_of(table))
        return store
