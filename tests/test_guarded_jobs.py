"""Guarded updates, appends and door lists on small tables made up for the tests."""

import datetime as dt
from decimal import Decimal
from boxoffice.plans import load_jobs, report_jobs
from boxoffice.sources import schemas as S
from boxoffice.sources.tables import table_path
from tests.conftest import data_dir
from tests.test_plans import plan_text

DAY = dt.date(2026, 6, 2)


def write(spark, folder, name, rows):
    spark.createDataFrame(rows, S.BY_NAME[name].schema).write.mode("overwrite").parquet(table_path(folder, name))


def showing(event, venue, seats=10, title="Play", start="20:00:00"):
    values = dict(id_event=event, id_location=venue, max_seats=seats, title=title, event_date=DAY,
                  event_start_time=start, event_end_time="22:00:00", min_age=0, ticket_price=Decimal(5), description="")
    return tuple(values.get(c) for c in S.BY_NAME["showing"].column_names)


def test_appended_ids_and_names_are_held_by_accepted_rows_only(spark, tmp_path):
    folder = str(tmp_path)
    write(spark, folder, "venue", [(i, n, 50, "Street", "Town") for i, n in
                                   [(1, "A"), (1, "B"), (2, "b"), (3, "a "), (4, "a"), (5, None), (5, "C"), (5, "C")]])
    write(spark, folder, "sponsor", [])
    write(spark, folder, "user_account", [])
    write(spark, folder, "showing", [showing(1, 1, seats=60), showing(2, 1), showing(3, 1, title="Other"), showing(4, 8)])
    got = load_jobs.append_rows(spark, folder)
    venues = sorted((r.id, r.reason or "") for r in got.where("table_name = 'venue'").collect())
    assert venues == [(1, ""), (1, "DUPLICATE_KEY"), (2, ""), (3, ""), (4, "DUPLICATE_KEY"), (5, ""), (5, "NOT_NULL")]
    shows = {r.id: r.reason for r in got.where("table_name = 'showing'").collect()}
    assert shows == {1: "EXCEEDS_VENUE", 2: None, 3: "DUPLICATE_KEY", 4: "UNKNOWN_VENUE"}


def test_accepted_rows_are_looked_up_once_by_id_and_once_by_name(spark):
    """Names made up for the test; the third row only gets its name because the second is refused."""
    rows = [(1, "A", "x"), (1, "B", "x"), (2, "b", "x"), (3, "B ", None), (4, "B", "x"), (4, "B", "x")]
    decided = load_jobs.append_decisions(spark.createDataFrame(rows, S.BY_NAME["sponsor"].schema), S.BY_NAME["sponsor"], None)
    assert plan_text(decided).count("Join ") == 2
    assert sorted((r.id_sponsor, r.sponsor_name, r.reason or "") for r in decided.collect()) == [
        (1, "A", ""), (1, "B", "DUPLICATE_KEY"), (2, "b", ""), (3, "B ", "NOT_NULL"), (4, "B", "DUPLICATE_KEY")]


def test_a_showing_without_guests_loses_its_door_list(spark, tmp_path):
    folder, out = data_dir("sf0.01"), str(tmp_path / "lists")
    first = report_jobs.publish_guest_lists(spark, folder, on_date=DAY, out_dir=out)
    events = {r.id_event for r in first.collect()}
    stored = lambda: {r.id_event for r in spark.read.parquet(out).select("id_event").distinct().collect()}
    assert events and stored() == events
    left = str(tmp_path / "state")
    lost = min(events)
    for name in S.BY_NAME:
        rows = spark.read.parquet(table_path(folder, name))
        rows = rows.where(rows.id_event != lost) if name == "registration" else rows
        rows.write.parquet(table_path(left, name))
    assert {r.id_event for r in report_jobs.publish_guest_lists(spark, left, on_date=DAY, out_dir=out).collect()} == stored()
    assert stored() == events - {lost}
