"""The mixed ticket request log against the one-at-a-time model: outcomes and tables, in one batch, in many and after a stop."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxoffice.operators import request_log, seating
from boxoffice.plans import log_jobs, stream_jobs
from boxoffice.sources import schemas as S
from boxoffice.sources.tables import State, load_state, requests_of, table_path
from tests import serial_model as M
from tests.conftest import data_dir

AS_OF = dt.date(2026, 6, 1)


def check(spark, folder, out, outcomes):
    model = M.Log(folder, AS_OF)
    want = {r["request_id"]: model.handle(r) for r in M.requests(folder, "ticket_requests")}
    got = {r.request_id: (r.accepted, r.status, r.id_booking) for r in outcomes.collect()}
    diff = {k: (got.get(k), want.get(k)) for k in set(got) | set(want) if got.get(k) != want.get(k)}
    assert not diff, f"{len(diff)} differ, e.g. {sorted(diff.items())[:5]}"
    state = log_jobs.CommitLog(spark, out).state(load_state(spark, folder))
    tickets = {(r.id_participant, r.id_event): (r.id_booking, r.purchase_price) for r in state.registration.collect()}
    assert tickets == model.held
    assert {r.id_booking: [r.total_amount, r.id_user] for r in state.booking.collect()} == model.bookings
    people = {r.id_participant: (r.id_user, r.name, r.surname, r.birth_date, r.contact_email) for r in state.participant.collect()}
    assert people == {k: (p["id_user"], p["name"], p["surname"], p["birth_date"], p["contact_email"]) for k, p in model.people.items()}
    return {status for _, status, _ in want.values()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_mixed_kinds_match_the_serial_model(spark, tmp_path, scale):
    out = str(tmp_path)
    outcomes = log_jobs.apply_request_log(spark, data_dir(scale), AS_OF, out)
    assert len(check(spark, data_dir(scale), out, outcomes)) >= 10


def test_an_account_is_handled_in_one_task_when_a_join_turns_into_a_broadcast(spark):
    """A join that is planned as sort-merge and found small while running leaves rows where they were read."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    # The requests are in the first four partitions, the people they name in the others.
    given = {"account": F.col("id") % 20, "request_id": F.col("id") % 200, "pos": F.when(F.col("id") < 200, -1).otherwise(0),
             "kind": F.lit("unregister"), "id_event": F.lit(1), "person": F.lit(1)}
    lines = spark.range(0, 400, 1, 8).select(*[given.get(c, F.lit(None)).cast(t).alias(c) for c, t in request_log.LINE.items()])
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        some = lines.join(spark.range(20).select(F.col("id").alias("account")), "account", "left_semi")
        happened = request_log._take_requests(some, None, with_changes=False).collect()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert sorted((r.request_id, r.status) for r in happened) == [(n, "NOT_FOUND") for n in range(200)]


def test_accounts_take_their_requests_again_only_when_seats_run_out(spark, monkeypatch):
    """Two people who want tickets, made up for the test: first with seats for both, then with one seat."""
    turns, take = [], request_log._take_requests
    monkeypatch.setattr(request_log, "_take_requests", lambda *args, **kw: turns.append(args) or take(*args, **kw))

    def frame(schema, rows):
        return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)

    for seats, second, expected_turns in ((2, "REGISTERED", 1), (1, "SOLD_OUT", 2)):
        tables = {
            "showing": [dict(id_event=1, title="Play", event_date=dt.date(2026, 7, 1), max_seats=seats, ticket_price=Decimal(10), min_age=0)],
            "user_account": [dict(id_user=u) for u in (1, 2)],
            "participant": [dict(id_participant=p, id_user=p, birth_date=dt.date(1990, 1, 1)) for p in (1, 2)]}
        state = State(**{t.name: frame(t.schema, tables.get(t.name, [])) for t in S.STATE_TABLES})
        requests = frame(S.LOGS["ticket_requests"][0], [dict(request_id=n, kind="existing", id_event=1, id_user=n, id_participant=n) for n in (1, 2)])
        turns.clear()
        happened = request_log.apply_requests(state, requests, AS_OF, 2).collect()
        assert {r.request_id: r.status for r in happened if r.what == "request"} == {1: "REGISTERED", 2: second}
        assert sorted(r.request_id for r in happened if r.what == "issued") == ([1, 2] if seats == 2 else [1])
        assert len(turns) == expected_turns


def test_a_stopped_run_goes_on_after_its_last_batch(spark, tmp_path, monkeypatch):
    folder, out, steps = data_dir("sf0.001"), str(tmp_path), []
    apply = log_jobs.apply_requests

    def stopping(*args):
        steps.append(args)
        if len(steps) == 2:
            raise RuntimeError("stopped for the test")
        return apply(*args)

    monkeypatch.setattr(log_jobs, "apply_requests", stopping)
    with pytest.raises(RuntimeError):
        log_jobs.apply_request_log(spark, folder, AS_OF, out, batch_requests=250)
    outcomes = log_jobs.apply_request_log(spark, folder, AS_OF, out, batch_requests=250)
    assert len(steps) == 4
    check(spark, folder, out, outcomes)
    log_jobs.apply_request_log(spark, folder, AS_OF, out)
    assert len(steps) == 4  # nothing was left to do


def test_seats_of_a_long_log_are_decided_in_blocks(spark, monkeypatch):
    draw = np.random.default_rng(3)
    rows, free = [], {1: 40, 2: -3, 3: 0, 4: 100_000}
    for event in free:
        for k in range(5000 if event < 4 else 50):
            need = int(draw.choice([0, 1, 1, 2, 5]))
            rows.append((event, k * 7, need, need if draw.random() < 0.9 else 0, 0) if draw.random() < 0.7 else (event, k * 7, 0, 0, 1))
    want, left = {}, dict(free)
    for event, request, need, take, give in rows:
        refused = 0 < need and left[event] < need
        left[event] += give - (0 if refused else take)
        want[event, request] = (refused, left[event])
    actions = spark.createDataFrame(rows, "id_event long, request_id long, need long, take long, give long").repartition(6)
    got = seating.decide_seats(actions, spark.createDataFrame(list(free.items()), "id_event long, free long"))
    assert {(r.id_event, r.request_id): (r.refused, r.seats_left) for r in got.collect()} == want


def test_decided_seats_keep_the_columns_of_their_actions(spark):
    rows = [(7, 1, 10, 2, 2, 0), (8, 1, 11, 1, 1, 0), (9, 1, 12, 0, 0, 1), (9, 1, 13, 1, 1, 0), (8, 2, 10, 1, 1, 0)]
    actions = spark.createDataFrame(rows, "account long, id_event long, request_id long, need long, take long, give long")
    got = seating.decide_seats(actions, spark.createDataFrame([(1, 2), (2, 1)], "id_event long, free long"))
    assert {(r.account, r.id_event, r.request_id) for r in got.where("refused").collect()} == {(8, 1, 11)}


def test_chained_swaps_leave_one_ticket_and_matching_totals(spark, tmp_path):
    """Swaps made up for the test: to a second and third date, there and back, and to the date it leaves."""
    folder = str(tmp_path / "state")
    eight, ten, day = Decimal(8), Decimal(10), dt.datetime(2026, 5, 1)
    show = dict(title="Play", event_date=dt.date(2026, 7, 1), max_seats=3, ticket_price=ten, min_age=0)
    tables = {
        "showing": [dict(show, id_event=e) for e in (1, 2, 3, 4)], "user_account": [dict(id_user=u) for u in (1, 2, 3)],
        "participant": [dict(id_participant=p, id_user=p, birth_date=dt.date(1990, 1, 1)) for p in (1, 2, 3)],
        "registration": [dict(id_participant=p, id_event=1, id_booking=p, registration_date=day, purchase_price=eight) for p in (1, 1, 2, 3)],
        "booking": [dict(id_booking=p, booking_date=day, total_amount=eight, id_user=p) for p in (1, 2, 3)]}
    for name, table in S.BY_NAME.items():
        rows = [tuple(r.get(c) for c in table.column_names) for r in tables.get(name, [])]
        spark.createDataFrame(rows, table.schema).write.parquet(table_path(folder, name))
    swaps = [(1, 1, 1, 2), (2, 1, 2, 3), (3, 2, 1, 2), (4, 2, 2, 1), (5, 3, 4, 4)]
    fields = ("request_id", "id_participant", "old_id_event", "new_id_event")
    schema = S.LOGS["ticket_requests"][0]
    rows = [dict(zip(fields, r), kind="swap", requested_at=day) for r in swaps]
    spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(table_path(folder, "ticket_requests"))

    out = str(tmp_path / "out")
    outcomes = log_jobs.apply_request_log(spark, folder, AS_OF, out)
    assert {r.request_id: r.id_booking for r in outcomes.collect()} == {1: 4, 2: 5, 3: 6, 4: 7, 5: 8}
    state = log_jobs.CommitLog(spark, out).state(load_state(spark, folder))
    left = {(r.id_participant, r.id_event, r.id_booking): r.purchase_price for r in state.registration.collect()}
    assert left == {(1, 3, 5): ten, (2, 1, 7): ten, (3, 1, 3): eight}
    assert {r.id_booking: r.total_amount for r in state.booking.collect()} == {1: 0, 2: 0, 3: eight, 4: 0, 5: ten, 6: 0, 7: ten, 8: 0}


def test_streamed_requests_end_with_the_batch_outcomes(spark, tmp_path):
    source, folder, out = data_dir("sf0.001"), str(tmp_path / "state"), str(tmp_path / "out")
    for name in S.BY_NAME:
        spark.read.parquet(table_path(source, name)).write.parquet(table_path(folder, name))
    requests, target = spark.read.parquet(table_path(source, "ticket_requests")), table_path(folder, "ticket_requests")
    requests.where("request_id <= 200").coalesce(1).write.parquet(target)
    first = stream_jobs.stream_ticket_requests(spark, folder, AS_OF, out)
    assert first.count() == requests.where("request_id <= 200").select("request_id").distinct().count()
    # Some earlier requests arrive again with the new ones.
    requests.where("request_id > 150").coalesce(1).write.mode("append").parquet(target)
    for _ in range(2):  # the second time without new files
        check(spark, source, f"{out}/batches", stream_jobs.stream_ticket_requests(spark, folder, AS_OF, out))


def test_cancelled_and_issued_tickets_are_looked_up_once(spark):
    """Bookings and outcomes are made from the tickets that changed, without reading all stored ones again."""
    folder = data_dir("sf0.001")
    state, requests = load_state(spark, folder), requests_of(spark, folder, "ticket_requests")
    happened = request_log.apply_requests(state, requests, AS_OF, 10**9)
    new, outcomes = request_log.new_state(state, requests, happened, 10**9, 10**9)
    stored = table_path(folder, "registration")
    for result in (new.booking, outcomes):
        assert not [f for f in result.inputFiles() if stored in f]
    assert [f for f in new.registration.inputFiles() if stored in f]
