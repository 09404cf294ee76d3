"""Business-rule checks and guarded updates over a folder of state tables.

Where a rule guards an update, the job applies a stand-in batch of updates
derived from the tables themselves (stated in each docstring), writes the
changed table and returns one decision per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.functions import payloads
from boxoffice.functions.columns import strict_date
from boxoffice.operators import people as P
from boxoffice.operators import rules as T
from boxoffice.plans import DEFAULT_AS_OF
from boxoffice.plans.outputs import Run
from boxoffice.sources.tables import load_state, requests_of

# Tickets registered from this time on count as new for booking_totals_add.
DEFAULT_SINCE = dt.datetime(2026, 4, 1)


def stamp_purchase_price(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored ticket treated as new: priced at its showing's current price."""
    state = load_state(spark, folder)
    return (T.stamp_purchase_price(state.tickets, state.showing)
            .select("id_participant", "id_event", "purchase_price"))


def booking_totals_add(spark: SparkSession, folder: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Add tickets registered since ``since`` to their bookings; write the bookings."""
    state = load_state(spark, folder)
    run = Run(spark, "booking_totals_add")
    booking = run.write("booking_totals", T.add_to_totals(state.booking, T.tickets_since(state, since)))
    run.write_state_table("booking", booking)
    return booking.select("id_booking", "total_amount")


def booking_totals_subtract(spark: SparkSession, folder: str) -> DataFrame:
    """Subtract the tickets named by the log's cancellations from their bookings; write them."""
    state = load_state(spark, folder)
    gone = T.unregistered_tickets(state, requests_of(spark, folder, "ticket_requests", "unregister"))
    run = Run(spark, "booking_totals_subtract")
    booking = run.write("booking_totals", T.add_to_totals(state.booking, gone, sign=-1))
    run.write_state_table("booking", booking)
    return booking.select("id_booking", "total_amount")


def purge_orphan_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the tickets named by cancellations, then the people left without any ticket."""
    state = load_state(spark, folder)
    gone = T.unregistered_tickets(state, requests_of(spark, folder, "ticket_requests", "unregister"))
    removed = gone.groupBy("id_participant").agg(F.count(F.lit(1)).alias("tickets_removed"))
    remaining = state.tickets.join(gone.select("id_participant", "id_event"),
                                   ["id_participant", "id_event"], "left_anti")
    orphans = removed.join(remaining.select("id_participant").distinct(), "id_participant",
                           "left_anti")
    run = Run(spark, "purge_orphan_participants")
    orphans = run.write("removed_people", orphans.select(
        "id_participant", F.col("tickets_removed").cast("bigint")))
    run.write_state_table("participant",
                          state.participant.join(orphans, "id_participant", "left_anti"))
    return orphans


def check_seat_capacity(spark: SparkSession, folder: str) -> DataFrame:
    requests = requests_of(spark, folder, "ticket_requests", "new", "existing")
    return T.check_seat_capacity(load_state(spark, folder), requests)


def check_event_fits_venue(spark: SparkSession, folder: str) -> DataFrame:
    state = load_state(spark, folder)
    return T.check_event_fits_venue(state.showing, state.venue)


def update_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in moves: every showing to the venue with the next higher id, or from the last to the first."""
    state = load_state(spark, folder)
    moves = state.showing.select("id_event", "id_location").join(T.next_venues(state), "id_location")
    run = Run(spark, "update_events")
    decisions = run.write("decisions", T.update_events(state, moves))
    run.write_state_table("showing", state.showing.drop("id_location")
                          .join(decisions.select("id_event", "id_location"), "id_event"))
    return decisions


def update_venue_capacity(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stand-in changes: every venue's capacity halves (rounded down)."""
    state = load_state(spark, folder)
    halves = state.venue.select("id_location", F.floor(F.col("capacity") / 2).cast("bigint")
                                .alias("new_capacity"))
    run = Run(spark, "update_venue_capacity")
    decisions = run.write("decisions", T.update_venue_capacity(state, halves, as_of))
    run.write_state_table("venue", state.venue.drop("capacity")
                          .join(decisions.select("id_location", "capacity"), "id_location"))
    return decisions


def check_contract_dates(spark: SparkSession, folder: str) -> DataFrame:
    state = load_state(spark, folder)
    return T.check_contract_dates(state.contracts, state.showing)


def update_contract_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the dates of the last amendment request per stored contract."""
    state = load_state(spark, folder)
    updates = requests_of(spark, folder, "contract_requests", "update")
    run = Run(spark, "update_contract_dates")
    decisions = run.write("decisions", T.update_contract_dates(state, updates))
    changed = decisions.select("id_sponsor", "id_event", F.col("contract_start_date").alias("_s"),
                               F.col("contract_end_date").alias("_e"))
    run.write_state_table("sponsorship", state.contracts
                          .join(changed, ["id_sponsor", "id_event"], "left")
                          .withColumn("contract_start_date", F.coalesce("_s", "contract_start_date"))
                          .withColumn("contract_end_date", F.coalesce("_e", "contract_end_date")))
    return decisions


def check_birth_dates(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return T.check_birth_dates(load_state(spark, folder).participant, as_of)


def check_minimum_age(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    requests = requests_of(spark, folder, "ticket_requests", "existing")
    return T.check_minimum_age(load_state(spark, folder), requests, as_of)


def update_participants(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stand-in corrections: every birth date moves ten years later (29 Feb becomes 28 Feb)."""
    state = load_state(spark, folder)
    later = state.participant.select("id_participant",
                                     F.add_months("birth_date", 120).alias("new_birth_date"))
    run = Run(spark, "update_participants")
    decisions = run.write("decisions", T.update_participants(state, later, as_of))
    run.write_state_table("participant", state.participant.drop("birth_date")
                          .join(decisions.select("id_participant", "birth_date"), "id_participant"))
    return decisions


def check_swap_targets(spark: SparkSession, folder: str) -> DataFrame:
    swaps = requests_of(spark, folder, "ticket_requests", "swap")
    return T.check_swap_targets(load_state(spark, folder).showing, swaps)


def check_ownership(spark: SparkSession, folder: str) -> DataFrame:
    requests = requests_of(spark, folder, "ticket_requests", "existing")
    return T.check_ownership(load_state(spark, folder).participant, requests)


def resolve_participants(spark: SparkSession, folder: str) -> DataFrame:
    requests = (requests_of(spark, folder, "ticket_requests", "new")
                .withColumn("birth", strict_date("birth_date")))
    return (P.resolve_participants(load_state(spark, folder).participant, requests)
            .select("request_id", "matches", F.col("match_id").alias("id_participant"), "is_new"))


def ambiguous_participants(spark: SparkSession, folder: str) -> DataFrame:
    return P.ambiguous_participants(load_state(spark, folder).participant)


def explode_group_people(spark: SparkSession, folder: str) -> DataFrame:
    groups = requests_of(spark, folder, "ticket_requests", "group").select("request_id", "payload")
    return payloads.people(groups).select(
        "request_id", "pos", F.col("p_name").alias("name"), F.col("p_surname").alias("surname"),
        F.col("p_dob").alias("dob"), F.col("p_email").alias("email"))


def explode_group_ids(spark: SparkSession, folder: str) -> DataFrame:
    groups = requests_of(spark, folder, "ticket_requests", "group_ids").select("request_id", "payload")
    return payloads.ids(groups).select("request_id", "pos", F.col("member").alias("id_participant"))
