"""Writing a job's tables to a fresh run folder and reading the result back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxoffice.session import new_output_dir
from boxoffice.sources import schemas as S


def conform(df: DataFrame, table: str) -> DataFrame:
    """A state table in its stored column order and types."""
    t = S.BY_NAME[table]
    return df.select(*[df[c.name].cast(c.dtype).alias(c.name) for c in t.columns])


class Run:
    """One run of a job: every table it writes goes below one new folder."""

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_output_dir(spark, job)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it read back, cutting its lineage."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write_state_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a state table under the name by which ``load_state`` finds it in the run's folder."""
        return self.write(f"{name}.parquet", conform(df, name))
