"""Closing periods one after another, the changes they publish, and sales reports."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from boxoffice.operators import reports
from boxoffice.plans import log_jobs, report_jobs
from boxoffice.sources import schemas as S
from boxoffice.sources.tables import load_state, requests_of, table_path
from tests.conftest import data_dir
from tests.test_plans import plan_text

AS_OF = dt.date(2026, 6, 1)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_the_written_state_starts_the_next_period(spark, tmp_path):
    folder, first, second = data_dir("sf0.001"), str(tmp_path / "first"), str(tmp_path / "second")
    report = {r.id_event: r for r in log_jobs.close_period(spark, folder, AS_OF, first).collect()}
    stored, new = load_state(spark, folder), load_state(spark, first)
    before = {r.id_event: r for r in reports.event_revenue_report(stored).collect()}
    after = {r.id_event: r for r in reports.event_revenue_report(new).collect()}
    assert set(report) == set(before) == set(after)
    for event, r in report.items():
        assert (r.tickets_sold, r.total_revenue) == (after[event].tickets_sold, after[event].total_revenue)
        assert (r.tickets_change, r.revenue_change) == (r.tickets_sold - before[event].tickets_sold, r.total_revenue - before[event].total_revenue)
    assert any(r.tickets_change for r in report.values())
    for log in ("ticket_requests", "contract_requests", "credential_changes"):
        spark.read.parquet(table_path(folder, log)).limit(0).write.parquet(table_path(first, log))
    again = log_jobs.close_period(spark, first, AS_OF, second)
    assert again.where("tickets_change != 0 or revenue_change != 0").count() == 0
    for table in S.BY_NAME:
        assert rows(load_state(spark, second).table(table).distinct()) == rows(new.table(table).distinct())


def test_published_changes_turn_the_stored_state_into_the_new_one(spark, tmp_path):
    folder, out = data_dir("odd"), str(tmp_path)
    changes = log_jobs.publish_changes(spark, folder, AS_OF, out)
    stored, new = load_state(spark, folder), load_state(spark, f"{out}/state")
    kinds = {(r.table_name, r.change) for r in changes.select("table_name", "change").distinct().collect()}
    assert {("booking", "INSERT"), ("booking", "UPDATE"), ("registration", "DELETE"), ("user_account", "UPDATE")} <= kinds
    for table in S.STATE_TABLES:
        key, kept = list(table.primary_key), stored.table(table.name).dropDuplicates(list(table.primary_key))
        if table.name in {t for t, _ in kinds}:
            upserts, deletes = (spark.read.parquet(f"{out}/changes/{table.name}/{part}") for part in ("upserts", "deletes"))
            kept = kept.join(upserts, key, "left_anti").join(deletes, key, "left_anti").unionByName(upserts)
        assert rows(kept.select(table.column_names)) == rows(new.table(table.name).dropDuplicates(key))


def test_changes_of_a_table_need_one_shuffle(spark):
    table = S.BY_NAME["registration"]
    ticket = lambda person, event, booking, price: (person, event, booking, dt.datetime(2026, 5, 1), price and Decimal(price))
    before = spark.createDataFrame([ticket(1, 1, 1, 5), ticket(1, 1, 1, 5), ticket(2, 1, 1, 5), ticket(3, 1, 1, None), ticket(4, 1, 1, None),
                                    ticket(None, 1, 1, 5), ticket(None, 2, 1, 5)], table.schema)
    after = spark.createDataFrame([ticket(1, 1, 1, 5), ticket(3, 1, 2, 6), ticket(4, 1, 1, None), ticket(5, 1, 1, 5), ticket(5, 1, 1, 5),
                                   ticket(None, 1, 1, 5), ticket(None, 2, 3, 5)], table.schema)
    changes = log_jobs.table_changes(table, before, after)
    assert {(tuple(r.key), r.change, tuple(r.changed_columns), r.row and tuple(r.row)) for r in changes.collect()} == {
        ((2, 1), "DELETE", (), None), ((3, 1), "UPDATE", ("id_booking", "purchase_price"), ticket(3, 1, 2, 6)),
        ((5, 1), "INSERT", (), ticket(5, 1, 1, 5)), ((None, 2), "UPDATE", ("id_booking",), ticket(None, 2, 3, 5))}
    assert changes.count() == 4
    assert plan_text(log_jobs.table_changes(table, before, after)).count("Exchange ") == 1
    assert log_jobs.table_changes(table, before.limit(0), after.limit(0)).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_sales_so_far(spark, scale):
    folder, day = data_dir(scale), dt.date(2026, 1, 1)
    state = load_state(spark, folder)
    final = state.tickets.groupBy("id_event").agg(F.count("*").alias("final"))
    got = report_jobs.forecast_sales(spark, folder, day)
    near = got.where(F.col("event_date") < day + dt.timedelta(days=90)).join(final, "id_event", "left").fillna(0)
    ours, plain = near.agg(F.sum(F.abs(F.col("tickets_expected") - F.col("final"))), F.sum(F.col("final") - F.col("tickets_so_far"))).first()
    assert ours <= 0.5 * float(plain), (ours, plain)
    assert got.count() == state.showing.where(F.col("event_date") >= day).count()
    assert got.where("tickets_expected < tickets_so_far").count() == 0


def test_people_reached_are_close_to_the_exact_number(spark):
    state = load_state(spark, data_dir("sf0.1"))
    exact = (state.contracts.join(state.showing, "id_event", "left_semi").join(state.tickets, "id_event")
             .groupBy("id_sponsor").agg(F.countDistinct("id_participant").alias("exact")))
    got = report_jobs.sponsor_reach(spark, data_dir("sf0.1")).join(exact, "id_sponsor", "left").fillna(0, ["exact"])
    assert got.count() == state.sponsor.count()
    assert got.where("abs(people_reached - exact) > 0.05 * exact or (exact = 0) != (people_reached = 0)").count() == 0
