"""Order-dependent numbering that stays parallel under skewed keys.

A window partitioned by a showing puts every request of a popular showing into
one task, and a global window puts the whole table into one. Here the rows are
sorted over range partitions of about equal size. A small summary, with one row
per key and partition, is summed up along each key, and every partition is then
numbered on its own. The results are exact and depend neither on how the input is
partitioned nor on how the order values are spaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.session import materialize


def _sorted(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The rows in order, with their range partition ``_part`` and their place ``_row`` in it.

    Both are written down once, since a repeated sort could deal the rows in another way.
    """
    place = F.monotonically_increasing_id()  # holds the partition from bit 33 on
    return materialize(df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
                       .withColumn("_part", F.shiftright(place, 33))
                       .withColumn("_row", place.bitwiseAND(F.lit((1 << 33) - 1))))


def _earlier(keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)


def _with_offsets(rows: DataFrame, offsets: DataFrame, keys: list[str]) -> DataFrame:
    """Join each key's offsets to its rows; NULL keys form a group of their own, as in windows."""
    renamed = offsets.withColumnsRenamed({k: f"_o_{k}" for k in [*keys, "_part"]})
    on = [rows[k].eqNullSafe(renamed[f"_o_{k}"]) for k in keys] + [rows["_part"] == renamed["_o__part"]]
    return rows.join(renamed, on).drop(*[f"_o_{k}" for k in [*keys, "_part"]])


def number_rows(df: DataFrame, keys: list[str], order: list[str], out: str, total: str | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of the row by the ``order`` columns within its keys.

    Rows that are equal in keys and order get their numbers in any order. With ``total``, also
    add a column of that name with the number of rows of the same keys.
    """
    rows = _sorted(df, keys, order)
    sizes = rows.groupBy(*keys, "_part").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    shift = F.coalesce(F.sum("_n").over(_earlier(keys)), F.lit(0)) - F.col("_first") + 1
    extra = [F.sum("_n").over(Window.partitionBy(*keys)).alias(total)] if total else []
    return (_with_offsets(rows, sizes.select(*keys, "_part", shift.alias("_shift"), *extra), keys)
            .withColumn(out, F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift"))


def running_sum(df: DataFrame, keys: list[str], order_col: str, value: Column | str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same keys with order <= this row's.

    ``order_col`` must be unique within the keys (a request id, say).
    """
    v = F.col(value) if isinstance(value, str) else value
    rows = _sorted(df.withColumn("_val", v.cast("bigint")), keys, [order_col])
    totals = rows.groupBy(*keys, "_part").agg(F.sum("_val").alias("_total"))
    before = F.coalesce(F.sum("_total").over(_earlier(keys)), F.lit(0))
    within = (Window.partitionBy(*keys, "_part").orderBy("_row")
              .rowsBetween(Window.unboundedPreceding, 0))
    return (_with_offsets(rows, totals.select(*keys, "_part", before.alias("_before")), keys)
            .withColumn(out, (F.col("_before") + F.sum("_val").over(within)).cast("bigint"))
            .drop("_part", "_row", "_val", "_before"))


def rank(df: DataFrame, keys: list[str], order_col: str, out: str) -> DataFrame:
    """Add ``out``: 1-based position of the row by ``order_col`` within its keys."""
    return number_rows(df, keys, [order_col], out)


def assign_ids(df: DataFrame, order_col: str, high_water: Column | int, out: str) -> DataFrame:
    """New gapless ids above ``high_water`` in ``order_col`` order, independent of partitioning."""
    hw = F.lit(high_water) if isinstance(high_water, int) else high_water
    return (rank(df, [], order_col, "_rank")
            .withColumn(out, (hw + F.col("_rank")).cast("bigint")).drop("_rank"))


def number_positions(df: DataFrame, order_col: str, position_col: str, out: str) -> DataFrame:
    """Add ``out``: 1-based number of the row by ``order_col`` and then by its position there."""
    return number_rows(df, [], [order_col, position_col], out)


def running_max_before(df: DataFrame, keys: list[str], order_col: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same keys with a smaller order value."""
    rows = _sorted(df, keys, [order_col])
    tops = rows.groupBy(*keys, "_part").agg(F.max(value).alias("_top"))
    within = (Window.partitionBy(*keys, "_part").orderBy("_row")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = tops.select(*keys, "_part", F.max("_top").over(_earlier(keys)).alias("_before"))
    return (_with_offsets(rows, offsets, keys)
            .withColumn(out, F.greatest(F.col("_before"), F.max(value).over(within)))
            .drop("_part", "_row", "_before"))
