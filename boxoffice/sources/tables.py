"""Typed reading of the state tables and request logs from a folder of Parquet files.

A state is an immutable bundle of the eight tables. Nothing is read eagerly:
each table is a lazily planned scan with an explicit schema, so Catalyst prunes
columns and pushes filters into the Parquet reader of every job.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from boxoffice.sources import schemas as S


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One state table under its fixed schema."""
    return spark.read.schema(S.BY_NAME[name].schema).parquet(table_path(folder, name))


def read_log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One request log under its fixed schema, repeated deliveries included."""
    schema = S.LOGS[name][0]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def requests_of(spark: SparkSession, folder: str, log: str, *kinds: str) -> DataFrame:
    """Distinct requests of a log, optionally of some kinds.

    Repeated deliveries carry the same id and are identical, so one copy per id
    is kept. The kind filter sits below the de-duplication so that it reaches
    the Parquet scan.
    """
    df = read_log(spark, folder, log)
    if kinds:
        df = df.filter(df.kind.isin(*kinds))
    return df.dropDuplicates([S.LOGS[log][1]])


@dataclass(frozen=True)
class State:
    venue: DataFrame
    sponsor: DataFrame
    showing: DataFrame
    user_account: DataFrame
    participant: DataFrame
    booking: DataFrame
    registration: DataFrame
    sponsorship: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **tables: DataFrame) -> "State":
        return replace(self, **tables)

    @property
    def tickets(self) -> DataFrame:
        """Distinct tickets: repeated registration rows are copies of one ticket."""
        return self.registration.dropDuplicates(["id_participant", "id_event"])

    @property
    def contracts(self) -> DataFrame:
        """Distinct contracts: repeated sponsorship rows are copies of one contract."""
        return self.sponsorship.dropDuplicates(["id_sponsor", "id_event"])


def load_state(spark: SparkSession, folder: str) -> State:
    return State(**{t.name: read_table(spark, folder, t.name) for t in S.STATE_TABLES})


def write_state(state: State, folder: str, names: tuple[str, ...] | None = None) -> None:
    """Write (some of) the tables of a state as Parquet below ``folder``."""
    for t in S.STATE_TABLES:
        if names is None or t.name in names:
            state.table(t.name).write.mode("overwrite").parquet(table_path(folder, t.name))
