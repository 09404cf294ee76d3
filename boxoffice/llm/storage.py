"""Intermediate tables in the cluster's shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.session import new_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared working folder and read it back.

    Later steps then start from files that survive a lost executor, and the work
    above them is not repeated. The files stay until the folder is cleaned.
    """
    path = new_output_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most_rows: int = 250_000) -> DataFrame:
    """A stored table of a few short columns, marked for broadcast if it has at most ``most_rows`` rows.

    Beyond that Spark joins it by shuffling, with the same result.
    """
    return F.broadcast(df) if df.count() <= most_rows else df
