"""Report jobs over a folder of state tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.functions.columns import ci
from boxoffice.operators import reports as R
from boxoffice.operators import sales
from boxoffice.plans import DEFAULT_AS_OF
from boxoffice.session import lasting_dir
from boxoffice.sources.tables import load_state, requests_of


def event_revenue_report(spark: SparkSession, folder: str, id_event: int | None = None) -> DataFrame:
    return R.event_revenue_report(load_state(spark, folder), id_event)


def event_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.event_stats(load_state(spark, folder))


def occupancy_rates(spark: SparkSession, folder: str) -> DataFrame:
    return R.occupancy_rates(load_state(spark, folder))


def sponsorship_status(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return R.sponsorship_status(load_state(spark, folder), as_of)


def event_sponsorships(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, id_event: int | None = None) -> DataFrame:
    return R.event_sponsorships(load_state(spark, folder), as_of, id_event)


def sponsor_portfolio(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, id_sponsor: int | None = None) -> DataFrame:
    return R.sponsor_portfolio(load_state(spark, folder), as_of, id_sponsor)


def user_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return R.user_tickets(load_state(spark, folder))


def single_ticket(spark: SparkSession, folder: str, pairs: DataFrame | None = None) -> DataFrame:
    """Ticket details for pairs of ``id_event`` and ``id_participant``.

    By default, these are all pairs that the cancellation requests of the log name.
    """
    pairs = requests_of(spark, folder, "ticket_requests", "unregister") if pairs is None else pairs
    return R.single_ticket(load_state(spark, folder), pairs)


def user_ticket_list(spark: SparkSession, folder: str, id_user: int | None = None) -> DataFrame:
    return R.user_ticket_list(load_state(spark, folder), id_user)


def user_registration_history(spark: SparkSession, folder: str,
                              id_user: int | None = None) -> DataFrame:
    return R.user_registration_history(load_state(spark, folder), id_user)


def user_participants(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                      id_user: int | None = None) -> DataFrame:
    return R.user_participants(load_state(spark, folder), as_of, id_user)


def participant_ages(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return R.participant_ages(load_state(spark, folder), as_of)


def ticket_codes(spark: SparkSession, folder: str) -> DataFrame:
    return R.ticket_codes(load_state(spark, folder))


def validate_ticket_codes(spark: SparkSession, folder: str, scans: DataFrame | None = None) -> DataFrame:
    """Tickets of the scanned codes (``scan_id`` and ``code``), by default of the whole scan log."""
    scans = requests_of(spark, folder, "gate_scans") if scans is None else scans
    return R.validate_ticket_codes(load_state(spark, folder), scans)


def event_guest_list(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                     id_event: int | None = None) -> DataFrame:
    return R.event_guest_list(load_state(spark, folder), as_of, id_event)


def user_bookings(spark: SparkSession, folder: str, id_user: int | None = None) -> DataFrame:
    return R.user_bookings(load_state(spark, folder), id_user)


def list_venues(spark: SparkSession, folder: str) -> DataFrame:
    return R.list_venues(load_state(spark, folder))


def list_sponsors(spark: SparkSession, folder: str) -> DataFrame:
    return R.list_sponsors(load_state(spark, folder))


def list_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return R.list_accounts(load_state(spark, folder))


def oversold_events(spark: SparkSession, folder: str) -> DataFrame:
    return R.oversold_events(load_state(spark, folder))


def reconcile_booking_totals(spark: SparkSession, folder: str) -> DataFrame:
    return R.reconcile_booking_totals(load_state(spark, folder))


def event_attendance(spark: SparkSession, folder: str) -> DataFrame:
    scans = requests_of(spark, folder, "gate_scans")
    return R.event_attendance(load_state(spark, folder), scans)


def sales_curve(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_curve(load_state(spark, folder))


# Half a year before the end of the stored sales, so that forecasts can be compared with them.
FORECAST_DAY = dt.date(2026, 1, 1)


def forecast_sales(spark: SparkSession, folder: str, as_of=FORECAST_DAY) -> DataFrame:
    return sales.forecast_sales(load_state(spark, folder), as_of)


def sponsor_reach(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sponsor_reach(load_state(spark, folder))


# Door lists are printed for the day after the business day by default.
DEFAULT_DOOR_DATE = DEFAULT_AS_OF + dt.timedelta(days=1)


def publish_guest_lists(spark: SparkSession, folder: str, on_date=DEFAULT_DOOR_DATE,
                        as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Write the guest list of each showing dated ``on_date`` to its own folder.

    Lists go to ``event_date=<day>/id_event=<id>`` below ``out_dir``, by default ``guest_lists`` in
    the shared folder. A rerun replaces all lists of its day, so a showing that lost its last guest
    has none. Returns guests and first and last surname per published showing.
    """
    state = load_state(spark, folder)
    day = state.showing.filter(F.col("event_date") == F.lit(on_date)).select("id_event")
    guests = R.event_guest_list(state, as_of).join(day, "id_event", "left_semi")
    target = out_dir or f"{lasting_dir(spark)}/guest_lists"
    (guests.repartition("id_event").sortWithinPartitions(
        "id_event", ci("surname"), ci("name"), "id_participant")
     .write.mode("overwrite").partitionBy("id_event").parquet(f"{target}/event_date={on_date}"))
    order = F.struct(ci("surname").alias("s"), ci("name").alias("n"), F.col("id_participant"))
    return (guests.groupBy("id_event")
            .agg(F.count(F.lit(1)).alias("guests"),
                 F.min_by("surname", order).alias("first_surname"),
                 F.max_by("surname", order).alias("last_surname"))
            .select("id_event", F.col("guests").cast("bigint"), "first_surname", "last_surname"))
