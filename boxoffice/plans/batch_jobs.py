"""Jobs that apply one kind of request from the logs to the state.

Each job decides every request of its kind, writes the decisions once, derives
the new tables from the written decisions (so the decision plan runs a single
time) and writes them, together with the outcome table it returns:
``request_id, accepted, status, id_booking``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.operators import accounts as A
from boxoffice.operators import contracts as K
from boxoffice.operators import registrations as X
from boxoffice.operators.request_log import apply_requests, new_state
from boxoffice.plans import DEFAULT_AS_OF
from boxoffice.plans.outputs import Run
from boxoffice.session import materialize
from boxoffice.sources.tables import State, load_state, requests_of


def high_water(df: DataFrame, col: str) -> int:
    """The largest stored id (0 for an empty table); a single scalar reaches the driver."""
    return df.agg(F.coalesce(F.max(col), F.lit(0)).alias("m")).first()["m"]


def _outcomes(run: Run, decisions: DataFrame) -> DataFrame:
    return run.write("outcomes", decisions.select("request_id", "accepted", "status",
                                                  F.col("id_booking").cast("bigint")))


def _new_bookings(accepted: DataFrame) -> DataFrame:
    """One booking per accepted request; ``accepted`` has id_booking, requested_at, id_user, total."""
    return accepted.select("id_booking", F.col("requested_at").alias("booking_date"),
                           F.col("total").alias("total_amount"), "id_user")


def _write_registrations(run: Run, state: State, bookings: DataFrame, tickets: DataFrame,
                         people: DataFrame | None = None) -> None:
    run.write_state_table("booking", state.booking.unionByName(bookings, allowMissingColumns=True))
    run.write_state_table("registration", state.registration.unionByName(
        tickets.select("id_participant", "id_event", "id_booking",
                       F.col("requested_at").alias("registration_date"),
                       F.col("price").alias("purchase_price"))))
    if people is not None:
        run.write_state_table("participant", state.participant.unionByName(people))


def register_existing(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    state = load_state(spark, folder)
    requests = requests_of(spark, folder, "ticket_requests", "existing")
    run = Run(spark, "register_existing")
    d = run.write("decisions", X.register_existing(state, requests, as_of,
                                                   high_water(state.booking, "id_booking")))
    acc = d.filter("accepted")
    _write_registrations(run, state, _new_bookings(acc.withColumn("total", F.col("price"))), acc)
    return _outcomes(run, d)


def register_new(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    state = load_state(spark, folder)
    requests = requests_of(spark, folder, "ticket_requests", "new")
    run = Run(spark, "register_new")
    d = run.write("decisions", X.register_new(
        state, requests, as_of, high_water(state.booking, "id_booking"),
        high_water(state.participant, "id_participant")))
    acc = d.filter("accepted")
    people = acc.filter("created").select("id_participant", "name", "surname",
                                          F.col("birth").alias("birth_date"), "contact_email",
                                          "id_user")
    _write_registrations(run, state, _new_bookings(acc.withColumn("total", F.col("price"))), acc,
                         people)
    return _outcomes(run, d)


def _group_tables(run: Run, state: State, d: DataFrame, seated: DataFrame,
                  people: DataFrame | None = None) -> None:
    acc = d.filter("accepted")
    sizes = seated.groupBy("request_id").agg(F.count(F.lit(1)).alias("_n"))
    bookings = _new_bookings(acc.join(sizes, "request_id", "left").withColumn(
        "total", F.col("price") * F.coalesce(F.col("_n"), F.lit(0))))
    tickets = seated.join(acc.select("request_id", "id_event", "id_booking", "requested_at",
                                     "price"), "request_id")
    _write_registrations(run, state, bookings, tickets, people)


def register_existing_group_json(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    state = load_state(spark, folder)
    requests = requests_of(spark, folder, "ticket_requests", "group_ids")
    run = Run(spark, "register_existing_group_json")
    decisions, seated = X.register_existing_group_json(
        state, requests, as_of, high_water(state.booking, "id_booking"))
    d = run.write("decisions", decisions)
    seated = run.write("seated", seated)
    _group_tables(run, state, d, seated)
    return _outcomes(run, d)


def register_group_json(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    state = load_state(spark, folder)
    requests = requests_of(spark, folder, "ticket_requests", "group")
    run = Run(spark, "register_group_json")
    decisions, seated = X.register_group_json(
        state, requests, as_of, high_water(state.booking, "id_booking"),
        high_water(state.participant, "id_participant"))
    d = run.write("decisions", decisions)
    seated = run.write("seated", seated)
    people = seated.filter("created").select("id_participant", "name", "surname",
                                             F.col("birth").alias("birth_date"), "contact_email",
                                             "id_user")
    _group_tables(run, state, d, seated.select("request_id", "id_participant"), people)
    return _outcomes(run, d)


def unregister(spark: SparkSession, folder: str) -> DataFrame:
    state = load_state(spark, folder)
    requests = requests_of(spark, folder, "ticket_requests", "unregister")
    run = Run(spark, "unregister")
    d = run.write("decisions", X.unregister(state, requests))
    gone = d.filter("accepted").select("id_participant", "id_event", "id_booking",
                                       F.col("price").alias("purchase_price"))
    removed = d.filter("removes_person").select("id_participant")
    run.write_state_table("registration", state.registration.join(
        gone.select("id_participant", "id_event"), ["id_participant", "id_event"], "left_anti"))
    sums = gone.groupBy("id_booking").agg(F.sum("purchase_price").alias("_minus"))
    run.write_state_table("booking", state.booking.join(sums, "id_booking", "left").withColumn(
        "total_amount", F.col("total_amount") - F.coalesce(F.col("_minus"), F.lit(0))))
    run.write_state_table("participant", state.participant.join(removed, "id_participant",
                                                                "left_anti"))
    return _outcomes(run, d)


def _contract_job(spark: SparkSession, folder: str, kind: str, apply) -> DataFrame:
    state = load_state(spark, folder)
    requests = requests_of(spark, folder, "contract_requests", kind)
    run = Run(spark, f"{kind}_sponsorships")
    outcomes, contracts = apply(state, requests)
    out = _outcomes(run, outcomes)
    run.write_state_table("sponsorship", contracts)
    return out


def cancel_sponsorships(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _contract_job(spark, folder, "cancel",
                         lambda s, r: K.cancel_sponsorships(s, r, as_of))


def add_sponsorships(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add contracts; whether one can be added does not depend on the business day."""
    return _contract_job(spark, folder, "add", K.add_sponsorships)


def update_sponsorships(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Amend contracts; whether one can be amended does not depend on the business day."""
    return _contract_job(spark, folder, "update", K.update_sponsorships)


def apply_contract_log(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, run: Run | None = None) -> DataFrame:
    """Apply additions, amendments and cancellations together, in request order."""
    state = load_state(spark, folder)
    run = run or Run(spark, "apply_contract_log")
    decisions = run.write("contract_decisions", K.decide_log(state, requests_of(spark, folder, "contract_requests"), as_of))
    run.write_state_table("sponsorship", K.contracts_after_log(state, decisions, as_of))
    return run.write("contract_outcomes", decisions.select(
        "request_id", "kind", F.col("status").isin("ADDED", "UPDATED", "CANCELLED").alias("accepted"), "status"))


def rotate_credentials(spark: SparkSession, folder: str, run: Run | None = None) -> DataFrame:
    state = load_state(spark, folder)
    changes = requests_of(spark, folder, "credential_changes")
    run = run or Run(spark, "rotate_credentials")
    outcomes, accounts = A.rotate_credentials(state, changes)
    out = run.write("credential_outcomes", outcomes)
    run.write_state_table("user_account", accounts)
    return out


def swap_event_date(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Apply the log's date swaps in request order; a swap frees a seat that a later one may take.

    A swap issues a new booking and ticket and drops the old ticket, if there is one.
    """
    state = load_state(spark, folder)
    requests = materialize(requests_of(spark, folder, "ticket_requests", "swap"))
    run = Run(spark, "swap_event_date")
    last_person = high_water(state.participant, "id_participant")
    happened = run.write("happened", apply_requests(state, requests, as_of, last_person))
    new, outcomes = new_state(state, requests, happened, high_water(state.booking, "id_booking"), last_person)
    for name in ("registration", "booking"):
        run.write_state_table(name, new.table(name))
    found = happened.where("what = 'request'").select("request_id", F.col("freed_event").isNotNull().alias("old_ticket_found"))
    return run.write("outcomes", outcomes.drop("kind").join(found, "request_id"))
