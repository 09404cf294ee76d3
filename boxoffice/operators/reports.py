"""Reports over the whole state: tickets, showings, contracts, accounts.

Every report covers all keys and keeps the key as a leading column; the
optional key parameters narrow it with a filter that Catalyst pushes into the
Parquet scans. Facts (tickets, contracts) are de-duplicated and aggregated per
showing *before* they meet the showing table, so the joins see one row per
showing and the two facts never multiply each other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.columns import age_on, as_date, ci, occupancy_rate, ticket_code
from boxoffice.sources.tables import State

MONEY_SUM = "decimal(18,2)"


def contract_status(end: str, start: str, as_of) -> F.Column:
    """Label of a contract on a day; the first matching rule wins."""
    a = as_date(as_of)
    return (F.when(F.col(end) < a, "Expired")
            .when(F.col(end) == a, "Expiring today")
            .when(F.col(start) > a, "Scheduled")
            .otherwise("Active"))


def _contract_rows(state: State, as_of) -> DataFrame:
    sponsors = state.sponsor.select("id_sponsor", "sponsor_name")
    showings = state.showing.select("id_event", F.col("title").alias("event_title"))
    return (state.contracts
            .join(sponsors, "id_sponsor")
            .join(showings, "id_event")
            .withColumn("current_status",
                        contract_status("contract_end_date", "contract_start_date", as_of)))


def sponsorship_status(state: State, as_of) -> DataFrame:
    return _contract_rows(state, as_of).select(
        "id_sponsor", "sponsor_name", "id_event", "event_title", "contract_start_date",
        "contract_end_date", "contract_value", "sponsor_level", "current_status")


def _only(rows: DataFrame, **keys: int | None) -> DataFrame:
    """The rows with the given keys; ``None`` stands for all."""
    for column, key in keys.items():
        rows = rows if key is None else rows.filter(F.col(column) == key)
    return rows


def event_sponsorships(state: State, as_of, id_event: int | None = None) -> DataFrame:
    return (_only(_contract_rows(state, as_of), id_event=id_event)
            .select("id_event", "id_sponsor", "sponsor_name", "contract_value",
                    "contract_start_date", "contract_end_date", "current_status",
                    "sponsor_level")
            .orderBy("id_event", F.desc("contract_value"), "id_sponsor"))


def sponsor_portfolio(state: State, as_of, id_sponsor: int | None = None) -> DataFrame:
    return (_only(_contract_rows(state, as_of), id_sponsor=id_sponsor)
            .select("id_sponsor", "id_event", "event_title", "contract_value",
                    "contract_start_date", "contract_end_date", "current_status",
                    "sponsor_level")
            .orderBy("id_sponsor", F.desc("contract_end_date"), "id_event"))


def _showings_at_venues(state: State) -> DataFrame:
    venues = state.venue.select("id_location", F.col("name").alias("location_name"),
                                "address", "city")
    return (state.showing
            .select("id_event", F.col("title").alias("event_name"), "event_date",
                    "event_start_time", "id_location")
            .join(venues, "id_location")
            .drop("id_location"))


def user_tickets(state: State) -> DataFrame:
    """One row per ticket whose showing, venue and holder exist, with its code."""
    people = state.participant.select("id_participant", "id_user", "name", "surname")
    return (state.tickets
            .join(_showings_at_venues(state), "id_event")
            .join(people, "id_participant")
            .select("id_user", "id_event", "id_participant", "id_booking", "event_name",
                    "location_name", "address", "city", "event_date", "event_start_time",
                    "name", "surname",
                    ticket_code("id_event", "id_participant", "registration_date")
                    .alias("ticket_code"),
                    "purchase_price", "registration_date"))


def single_ticket(state: State, pairs: DataFrame) -> DataFrame:
    """Ticket details for many (id_event, id_participant) pairs; zero or one row each."""
    wanted = (pairs.select("id_event", "id_participant")
              .filter(F.col("id_event").isNotNull() & F.col("id_participant").isNotNull())
              .distinct())
    return (user_tickets(state)
            .join(wanted, ["id_event", "id_participant"], "left_semi")
            .select("id_event", "id_participant", "event_name", "location_name", "address",
                    "city", "event_date", "event_start_time", "name", "surname",
                    "ticket_code", "purchase_price", "registration_date"))


def _tickets_with_holders(state: State) -> DataFrame:
    people = state.participant.select("id_participant", "id_user", "name", "surname")
    showings = state.showing.select("id_event", "title", "event_date", "event_start_time")
    return state.tickets.join(showings, "id_event").join(people, "id_participant")


def user_ticket_list(state: State, id_user: int | None = None) -> DataFrame:
    df = _tickets_with_holders(state)
    if id_user is not None:
        df = df.filter(F.col("id_user") == id_user)
    return (df.select("id_user", "id_event", "id_participant",
                      F.col("title").alias("event_name"), "event_date",
                      F.concat(F.col("name"), F.lit(" "), F.col("surname")).alias("participant"))
            .orderBy("id_user", F.desc("event_date"), "id_event", "id_participant"))


def user_registration_history(state: State, id_user: int | None = None) -> DataFrame:
    df = _tickets_with_holders(state)
    if id_user is not None:
        df = df.filter(F.col("id_user") == id_user)
    return (df.select("id_user", "id_participant",
                      F.col("name").alias("participant_name"),
                      F.col("surname").alias("participant_surname"),
                      "id_event", F.col("title").alias("event_title"), "event_date",
                      "event_start_time")
            .orderBy("id_user", ci("participant_surname"), ci("participant_name"),
                     F.desc("event_date"), "id_participant", "id_event"))


def participant_ages(state: State, as_of) -> DataFrame:
    return state.participant.select("id_participant",
                                    age_on("birth_date", as_of).alias("age"))


def user_participants(state: State, as_of, id_user: int | None = None) -> DataFrame:
    df = state.participant
    if id_user is not None:
        df = df.filter(F.col("id_user") == id_user)
    return (df.select("id_user", "id_participant", "name", "surname", "birth_date",
                      age_on("birth_date", as_of).alias("age"), "contact_email")
            .orderBy("id_user", ci("surname"), ci("name"), "id_participant"))


def ticket_codes(state: State) -> DataFrame:
    return state.tickets.select(
        "id_participant", "id_event",
        ticket_code("id_event", "id_participant", "registration_date").alias("ticket_code"))


def sales_per_showing(state: State, id_event: int | None = None) -> DataFrame:
    """Distinct tickets and their revenue per showing (partial aggregation map-side)."""
    t = state.registration
    if id_event is not None:
        t = t.filter(F.col("id_event") == id_event)
    return (t.dropDuplicates(["id_participant", "id_event"])
            .groupBy("id_event")
            .agg(F.count(F.lit(1)).alias("tickets_sold"),
                 F.sum("purchase_price").alias("revenue_tickets")))


def event_stats(state: State) -> DataFrame:
    sold = F.coalesce(F.col("tickets_sold"), F.lit(0)).cast("bigint")
    return (state.showing.join(sales_per_showing(state), "id_event", "left")
            .select("id_event", "title", "event_date", "max_seats",
                    sold.alias("tickets_sold"),
                    (F.col("max_seats") - sold).alias("seats_remaining"),
                    F.coalesce(F.col("revenue_tickets"), F.lit(0)).cast(MONEY_SUM)
                    .alias("total_revenue"),
                    occupancy_rate(sold, F.col("max_seats")).alias("occupancy_rate")))


def occupancy_rates(state: State) -> DataFrame:
    sold = F.coalesce(F.col("tickets_sold"), F.lit(0)).cast("bigint")
    return (state.showing.select("id_event", "max_seats")
            .join(sales_per_showing(state), "id_event", "left")
            .select("id_event", sold.alias("tickets_sold"),
                    occupancy_rate(sold, F.col("max_seats")).alias("occupancy_rate")))


def event_revenue_report(state: State, id_event: int | None = None) -> DataFrame:
    """Occupancy and revenue per showing; each fact is aggregated on its own first."""
    showings = state.showing
    contracts = state.sponsorship
    if id_event is not None:
        showings = showings.filter(F.col("id_event") == id_event)
        contracts = contracts.filter(F.col("id_event") == id_event)
    sponsored = (contracts.dropDuplicates(["id_sponsor", "id_event"])
                 .groupBy("id_event")
                 .agg(F.sum("contract_value").alias("revenue_sponsorship")))
    sold = F.coalesce(F.col("tickets_sold"), F.lit(0)).cast("bigint")
    tickets = F.coalesce(F.col("revenue_tickets"), F.lit(0)).cast(MONEY_SUM)
    sponsors = F.coalesce(F.col("revenue_sponsorship"), F.lit(0)).cast(MONEY_SUM)
    return (showings
            .join(sales_per_showing(state, id_event), "id_event", "left")
            .join(sponsored, "id_event", "left")
            .select("id_event", F.col("title").alias("event_title"), "event_date",
                    sold.alias("tickets_sold"), F.col("max_seats").alias("total_capacity"),
                    occupancy_rate(sold, F.col("max_seats")).alias("occupancy_rate"),
                    tickets.alias("revenue_tickets"), sponsors.alias("revenue_sponsorship"),
                    (tickets + sponsors).cast(MONEY_SUM).alias("total_revenue"))
            .orderBy(F.desc("total_revenue"), "id_event"))


def event_guest_list(state: State, as_of, id_event: int | None = None) -> DataFrame:
    """Guests per showing; the buyer is the holder's account, not the booking's."""
    tickets = state.tickets
    if id_event is not None:
        tickets = tickets.filter(F.col("id_event") == id_event)
    people = state.participant.select("id_participant", "name", "surname", "birth_date",
                                      "id_user")
    accounts = state.user_account.select("id_user", F.col("login_email").alias("buyer_email"))
    return (tickets.join(people, "id_participant").join(accounts, "id_user")
            .select("id_event", "id_participant", "name", "surname", "birth_date",
                    age_on("birth_date", as_of).alias("age"),
                    ticket_code("id_event", "id_participant", "registration_date")
                    .alias("ticket_code"),
                    "registration_date", "buyer_email")
            .orderBy("id_event", ci("surname"), ci("name"), "id_participant"))


def user_bookings(state: State, id_user: int | None = None) -> DataFrame:
    df = state.booking
    if id_user is not None:
        df = df.filter(F.col("id_user") == id_user)
    return df.select("id_booking", "booking_date", "total_amount", "id_user")


def list_venues(state: State) -> DataFrame:
    return state.venue.select("id_location", "name", "capacity", "address", "city")


def list_sponsors(state: State) -> DataFrame:
    return state.sponsor.select("id_sponsor", "sponsor_name", "contact")


def list_accounts(state: State) -> DataFrame:
    return state.user_account.select("id_user", "login_email", "registration_date")


def oversold_events(state: State) -> DataFrame:
    return (sales_per_showing(state)
            .join(state.showing.select("id_event", "max_seats"), "id_event")
            .filter(F.col("tickets_sold") > F.col("max_seats"))
            .select("id_event", "max_seats", "tickets_sold",
                    (F.col("tickets_sold") - F.col("max_seats")).alias("excess")))


def reconcile_booking_totals(state: State) -> DataFrame:
    per_booking = (state.tickets.groupBy("id_booking")
                   .agg(F.sum("purchase_price").alias("ticket_total")))
    total = F.coalesce(F.col("ticket_total"), F.lit(0)).cast(MONEY_SUM)
    return (state.booking.select("id_booking", "total_amount")
            .join(per_booking, "id_booking", "left")
            .withColumn("ticket_total", total)
            .filter(F.col("total_amount") != F.col("ticket_total"))
            .select("id_booking", "total_amount", "ticket_total",
                    (F.col("total_amount") - F.col("ticket_total")).cast(MONEY_SUM)
                    .alias("difference")))


def valid_scans(scans: DataFrame, codes: DataFrame) -> DataFrame:
    """Scans whose code equals an issued ticket code ignoring case.

    ``codes`` has ``id_event``, ``id_participant`` and ``ticket_code``; the scan
    side is joined on its upper-cased code, so each scan finds at most one ticket.
    """
    return (scans.withColumn("ticket_code", F.upper("code"))
            .join(codes, "ticket_code"))


def event_attendance(state: State, scans: DataFrame) -> DataFrame:
    """Tickets sold against tickets scanned at least once, per showing."""
    codes = ticket_codes(state)
    admitted = (valid_scans(scans.select("scan_id", "code"), codes)
                .select("id_event", "id_participant").distinct()
                .groupBy("id_event").agg(F.count(F.lit(1)).alias("admitted")))
    sold = F.coalesce(F.col("tickets_sold"), F.lit(0)).cast("bigint")
    adm = F.coalesce(F.col("admitted"), F.lit(0)).cast("bigint")
    return (state.showing.select("id_event")
            .join(sales_per_showing(state).select("id_event", "tickets_sold"), "id_event", "left")
            .join(admitted, "id_event", "left")
            .select("id_event", sold.alias("tickets_sold"), adm.alias("admitted"),
                    (sold - adm).alias("no_shows"),
                    F.when(sold > 0, adm / sold).cast("double").alias("attendance_rate")))


def validate_ticket_codes(state: State, scans: DataFrame) -> DataFrame:
    tickets = user_tickets(state).select("ticket_code", "event_name", "event_date", "name",
                                         "surname")
    return (scans.select("scan_id", F.upper("code").alias("ticket_code"))
            .join(tickets, "ticket_code")
            .select("scan_id", F.lit("VALID").alias("status"), "event_name", "event_date",
                    "name", "surname", "ticket_code"))
