"""Loading jobs: typed state tables, ordered request batches, guarded appends,
column defaults and surrogate keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice.functions.columns import ci
from boxoffice.operators import ordering
from boxoffice.plans.batch_jobs import high_water
from boxoffice.plans.outputs import Run
from boxoffice.session import materialize
from boxoffice.sources import loading as L
from boxoffice.sources import schemas as S
from boxoffice.sources.tables import read_table, requests_of


def load_typed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Read the state tables under their schemas; write typed tables and quarantined rows."""
    run = Run(spark, "load_typed_tables")
    for t in S.STATE_TABLES:
        good, bad = L.typed_table(spark, folder, t)
        run.write(f"typed/{t.name}", good)
        run.write(f"quarantine/{t.name}", bad)
    return run.write("counts", L.union_all([L.load_counts(spark, folder, t) for t in S.STATE_TABLES]))


def load_request_logs(spark: SparkSession, folder: str) -> DataFrame:
    """De-duplicate the four logs, write one id-ordered batch per log and kind, report counts."""
    run = Run(spark, "load_request_logs")
    counts = []
    for log, (_, id_col, _) in S.LOGS.items():
        flagged, c = L.log_batches(spark, folder, log)
        flagged = run.write(f"flagged/{log}", flagged)
        (flagged.repartitionByRange(id_col).sortWithinPartitions("kind", id_col)
         .write.mode("overwrite").partitionBy("kind").parquet(run.path(f"batches/{log}")))
        counts.append(c)
    return run.write("counts", L.union_all(counts))


def fill_defaults(df: DataFrame, table: str, requested_at: dt.datetime | Column | None = None) -> DataFrame:
    """Add absent columns with their defaults: money 0.00, minimum age 0, times the request time.

    ``requested_at`` is one time for all rows or a column of ``df``; it is cut to whole
    seconds. Present columns, NULLs included, are left as they are.
    """
    t = S.BY_NAME[table]
    out = df
    for c in t.columns:
        if c.name in df.columns:
            continue
        if c.dtype == S.MONEY:
            out = out.withColumn(c.name, F.lit(0).cast(S.MONEY))
        elif c.name == "min_age":
            out = out.withColumn(c.name, F.lit(0).cast("bigint"))
        elif c.dtype == S.STAMP and requested_at is not None:
            out = out.withColumn(c.name, F.date_trunc("second", F.lit(requested_at)).cast("timestamp_ntz"))
    return out.select(*[c for c in t.column_names if c in out.columns])


def fill_showing_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Showings arriving without price and minimum age get 0.00 and 0."""
    incoming = read_table(spark, folder, "showing").drop("ticket_price", "min_age")
    return fill_defaults(incoming, "showing")


def assign_surrogate_keys(spark: SparkSession, folder: str, high_water_mark: int | None = None) -> DataFrame:
    """One new booking id per distinct ticket request, above the stored maximum, in request order."""
    stored = high_water(read_table(spark, folder, "booking"), "id_booking")
    mark = max(stored, high_water_mark or 0)
    ids = requests_of(spark, folder, "ticket_requests").select("request_id")
    return ordering.assign_ids(ids, "request_id", mark, "new_id").select("request_id", "new_id")


APPEND_ORDER = ("venue", "sponsor", "user_account", "showing")
APPEND_KEYS = {"venue": ["name"], "sponsor": ["sponsor_name"], "user_account": ["login_email"],
               "showing": ["id_location", "event_date", "event_start_time"]}
APPEND_CHECKS = {"showing": "ticket_price < 0", "user_account": "NOT contains(login_email, '@')"}


def _first_holders(valid: DataFrame) -> DataFrame:
    """The rows that get their keys when taken in turn, each blocked by accepted rows only.

    A row that comes first under both its keys is accepted, and blocks the rest of both sets.
    Rows that were behind a blocked one are looked at again until none is left.
    """
    accepted, open_rows, columns = [], valid, ["_turn", "_id", "_key"]
    by_id, by_key = Window.partitionBy("_id"), Window.partitionBy("_key")
    while True:
        # Both steps by key follow each other, so that rows are dealt by key only once.
        rows = (open_rows.withColumn("_first_id", F.col("_turn") == F.min("_turn").over(by_id))
                .withColumn("_first", F.col("_first_id") & (F.col("_turn") == F.min("_turn").over(by_key)))
                .withColumn("_held_key", F.max("_first").over(by_key))
                .withColumn("_held", F.col("_held_key") | F.max("_first").over(by_id)))
        rows = materialize(rows.select(*columns, "_first", "_held"))
        accepted.append(rows.filter("_first").select(*columns))
        open_rows = rows.filter("not _held").select(*columns)
        if open_rows.isEmpty():
            return L.union_all(accepted)


def append_decisions(df: DataFrame, table: S.Table, after_dup: F.Column | None) -> DataFrame:
    """Reasons for one table's candidates: column rules, then keys held by an accepted row, then the rest.

    Each table has one effective unique text key besides its id (a showing's title key contains
    its venue key). Rows are taken in id order, rows of one id by their other columns.
    """
    pk = table.primary_key[0]
    pre = F.split(L.first_broken_rule(table), ":")[0]
    rest = after_dup if after_dup is not None else F.lit(None).cast("string")
    keys = [ci(c) if c in S.CI_TEXT_KEYS else F.col(c) for c in APPEND_KEYS[table.name]]
    turn = F.struct(pk, *[c for c in table.column_names if c != pk])
    d = materialize(df.distinct().withColumn("_pre", pre).withColumn("_rest", rest)).withColumn("_turn", turn)
    valid = d.filter("_pre is null and _rest is null").select(
        "_turn", F.col(pk).alias("_id"), F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)]).alias("_key"))
    holders = _first_holders(valid)
    by_id = holders.select("_id", F.col("_turn").alias("_id_turn"))
    held = holders.select("_key", F.col("_turn").alias("_key_turn"))
    d = (d.withColumn("_id", F.col(pk)).withColumn("_key", F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)]))
         .join(by_id, "_id", "left").join(held, "_key", "left"))
    dup = F.coalesce(F.col("_turn") > F.col("_id_turn"), F.lit(False)) | F.coalesce(F.col("_turn") > F.col("_key_turn"), F.lit(False))
    reason = F.coalesce("_pre", F.when(dup, "DUPLICATE_KEY"), "_rest")
    return d.select(*table.column_names, reason.alias("reason"), reason.isNull().alias("accepted"))


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append venues, sponsors, accounts and showings to an empty store, each row only if valid."""
    run = Run(spark, "append_rows")
    outcomes, accepted = [], {}
    for name in APPEND_ORDER:
        table = S.BY_NAME[name]
        df = read_table(spark, folder, name)
        after = None
        if name in APPEND_CHECKS:
            after = F.when(F.coalesce(F.expr(APPEND_CHECKS[name]), F.lit(False)), "CHECK")
        if name == "showing":
            venues = accepted["venue"].select("id_location", F.col("capacity").alias("_cap"),
                                              F.lit(True).alias("_venue"))
            df = df.join(venues, "id_location", "left")
            after = (F.when(F.coalesce(F.expr(APPEND_CHECKS[name]), F.lit(False)), "CHECK")
                     .when(F.col("_venue").isNull(), "UNKNOWN_VENUE")
                     .when(F.col("max_seats") > F.col("_cap"), "EXCEEDS_VENUE"))
        decided = run.write(f"decisions/{name}", append_decisions(df, table, after))
        accepted[name] = run.write_state_table(name, decided.filter("accepted"))
        pk = table.primary_key[0]
        outcomes.append(decided.select(F.lit(name).alias("table_name"), F.col(pk).alias("id"),
                                       "accepted", "reason"))
    return L.union_all(outcomes)
