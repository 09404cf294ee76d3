"""Boundary cases of the shared column expressions and the seating fold."""

import datetime as dt

from pyspark.sql import functions as F

from boxoffice.functions.columns import age_on, occupancy_rate, ticket_code
from boxoffice.operators import admission, ordering
from boxoffice.plans.load_jobs import fill_defaults


def test_occupancy_rate_boundaries(spark):
    df = spark.createDataFrame([(0, 50), (23, 80), (0, 0), (120, 100), (1, 50), (1, 3)],
                               "sold long, seats long")
    got = [r[0] for r in df.select(occupancy_rate("sold", "seats")).collect()]
    assert got == ["0.0%", "28.8%", None, "120.0%", "2.0%", "33.3%"]


def test_age_in_completed_years(spark):
    df = spark.createDataFrame([(dt.date(2004, 2, 29), dt.date(2022, 2, 28)),
                                (dt.date(2004, 2, 29), dt.date(2022, 3, 1)),
                                (dt.date(2030, 1, 1), dt.date(2026, 6, 1)),
                                (None, dt.date(2026, 6, 1))], "b date, a date")
    got = [r[0] for r in df.select(age_on("b", F.col("a"))).collect()]
    assert got == [17, 18, -4, None]


def test_ticket_code_example(spark):
    df = spark.createDataFrame([(2, 11, dt.datetime(2025, 6, 1, 12, 0, 0))],
                               "e long, p long, t timestamp_ntz")
    assert df.select(ticket_code("e", "p", "t")).first()[0] == "2-B-683C40C0"


def test_groups_of_two_two_one_with_three_seats(spark):
    groups = spark.createDataFrame([(1, 7, [1, 2]), (2, 7, [3, 4]), (3, 7, [5]), (4, 7, [])],
                                   "request_id long, id_event long, members array<long>")
    free = spark.createDataFrame([(7, 3)], "id_event long, free long")
    got = {r.request_id: (r.accepted, r.seats_left)
           for r in admission.admit_groups(groups, free).collect()}
    assert got == {1: (True, 1), 2: (False, 1), 3: (True, 0), 4: (True, 0)}


def test_group_sharing_a_member_with_an_admitted_group_is_refused(spark):
    groups = spark.createDataFrame([(1, 7, [1, 2]), (2, 7, [2, 3]), (3, 7, [4])],
                                   "request_id long, id_event long, members array<long>")
    free = spark.createDataFrame([(7, 100)], "id_event long, free long")
    got = {r.request_id: r.accepted for r in admission.admit_groups(groups, free).collect()}
    assert got == {1: True, 2: False, 3: True}


def test_ranks_do_not_depend_on_partitioning(spark):
    ids = [*range(1, 400), 7 * 10 ** 17, 9 * 10 ** 17]  # spaced unevenly
    df = spark.createDataFrame([(i, i % 3 or None) for i in ids], "rid long, k long")
    a = ordering.rank(df.repartition(7), ["k"], "rid", "r")
    b = ordering.rank(df.coalesce(1), ["k"], "rid", "r")
    want = [(i, i % 3 or None, sum(j % 3 == i % 3 for j in ids if j <= i)) for i in ids]
    assert {tuple(r) for r in a.collect()} == {tuple(r) for r in b.collect()} == set(want)


def test_running_sums_and_maxima_follow_the_order(spark):
    rows = [(i * i * i, i % 2, (i * 37) % 50) for i in range(300)]
    df = spark.createDataFrame(rows, "rid long, k long, v long").repartition(5)
    sums = {r.rid: r.s for r in ordering.running_sum(df, ["k"], "rid", "v", "s").collect()}
    tops = {r.rid: r.m for r in ordering.running_max_before(df, ["k"], "rid", "v", "m").collect()}
    for rid, k, v in rows:
        before = [w for other, l, w in rows if l == k and other < rid]
        assert sums[rid] == sum(before) + v
        assert tops[rid] == (max(before) if before else None)


def test_absent_times_take_each_rows_request_time(spark):
    rows = spark.sql("select 1L as id_booking, timestamp_ntz'2026-05-01 10:00:00.75' as at "
                     "union all select 2L, timestamp_ntz'2026-05-02 11:30:05'")
    got = {r.id_booking: str(r.booking_date) for r in fill_defaults(rows, "booking", rows["at"]).collect()}
    assert got == {1: "2026-05-01 10:00:00", 2: "2026-05-02 11:30:05"}
