"""Loading raw tables and logs: typing, de-duplication, quarantine and ordered batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.operators import ordering
from boxoffice.operators.constraints import domain_tests, not_null_tests
from boxoffice.sources import schemas as S
from boxoffice.sources.tables import read_log, read_table

# Outcome of a column rule check, in the order rules are tested.
COLUMN_RULES = ("NOT_NULL", "DOMAIN")


def first_broken_rule(table: S.Table):
    """The first column rule a row breaks ('NOT_NULL' or 'DOMAIN' with the column), or NULL."""
    rule = F.lit(None).cast("string")
    for r, d, t in reversed(not_null_tests(table) + domain_tests(table)):
        rule = F.when(F.coalesce(t, F.lit(False)), F.lit(f"{r}:{d}")).otherwise(rule)
    return rule


def typed_table(spark: SparkSession, folder: str, table: S.Table) -> tuple[DataFrame, DataFrame]:
    """(distinct rows passing the column rules, distinct rows breaking one with ``failed_rule``)."""
    rows = read_table(spark, folder, table.name).distinct()
    checked = rows.withColumn("failed_rule", first_broken_rule(table))
    return (checked.filter(F.col("failed_rule").isNull()).drop("failed_rule"),
            checked.filter(F.col("failed_rule").isNotNull()))


def load_counts(spark: SparkSession, folder: str, table: S.Table) -> DataFrame:
    raw = read_table(spark, folder, table.name)
    copies = (raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
              .withColumn("failed_rule", first_broken_rule(table)))
    stats = copies.agg(F.sum("_copies").alias("rows_in"),
                       F.count(F.lit(1)).alias("distinct_rows"),
                       F.count("failed_rule").alias("quarantined"))
    return (stats
            .select(F.lit(table.name).alias("table_name"), F.col("rows_in").cast("bigint"),
                    (F.col("rows_in") - F.col("distinct_rows")).cast("bigint").alias("repeats"),
                    F.col("quarantined").cast("bigint"),
                    (F.col("distinct_rows") - F.col("quarantined")).cast("bigint").alias("rows_out")))


def log_batches(spark: SparkSession, folder: str, log: str) -> tuple[DataFrame, DataFrame]:
    """(distinct requests of a log with a ``late`` flag, per-kind counts).

    A request is late when its time is earlier than that of some request with a
    lower id in the same log; order of application stays by id.
    """
    schema, id_col, time_col = S.LOGS[log]
    raw = read_log(spark, folder, log)
    if "kind" not in raw.columns:
        raw = raw.withColumn("kind", F.lit(None).cast("string"))
    distinct = raw.dropDuplicates([id_col])
    flagged = (ordering.running_max_before(distinct, [], id_col, time_col, "_prev_time")
               .withColumn("late", F.coalesce(F.col(time_col) < F.col("_prev_time"), F.lit(False)))
               .drop("_prev_time"))
    raw_counts = raw.groupBy(F.col("kind").alias("_kind")).agg(F.count(F.lit(1)).alias("_rows"))
    per_kind = (flagged.groupBy("kind")
                .agg(F.count(F.lit(1)).alias("requests"),
                     F.sum(F.col("late").cast("int")).alias("late")))
    counts = (per_kind.join(raw_counts, per_kind["kind"].eqNullSafe(raw_counts["_kind"]))
              .select(F.lit(log).alias("log_name"), F.col("kind"),
                      F.col("requests").cast("bigint"),
                      (F.col("_rows") - F.col("requests")).cast("bigint").alias("repeats"),
                      F.col("late").cast("bigint")))
    return flagged, counts


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
