"""Data-quality audits and guarded deletes over a folder of state tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.functions.columns import age_on, row_key
from boxoffice.operators import constraints as C
from boxoffice.operators import reports as R
from boxoffice.plans import DEFAULT_AS_OF
from boxoffice.plans.outputs import Run
from boxoffice.session import deal
from boxoffice.sources.tables import State, load_state


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return C.check_not_null(load_state(spark, folder))


def check_column_domains(spark: SparkSession, folder: str) -> DataFrame:
    return C.check_column_domains(load_state(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return C.check_unique_keys(load_state(spark, folder))


def check_row_predicates(spark: SparkSession, folder: str) -> DataFrame:
    return C.check_row_predicates(load_state(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return C.check_foreign_keys(load_state(spark, folder))


def _violations(df: DataFrame, table: str, key: list[str], rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), row_key(*key).alias("row_key"),
                     F.lit(rule).alias("rule"), F.lit(rule).alias("detail"))


def business_rule_violations(state: State, as_of) -> DataFrame:
    """Rows breaking the rules the store enforces with triggers, in audit form."""
    unborn = state.participant.filter(F.col("birth_date") > F.lit(as_of))
    state = state.with_tables(registration=deal(state.registration, "id_participant"), booking=deal(state.booking, "id_booking"))
    showing = state.showing
    venue_caps = state.venue.select("id_location", "capacity")
    exceeds = (showing.join(venue_caps, "id_location")
               .filter(F.col("max_seats") > F.col("capacity")))
    oversold = R.oversold_events(state)
    young = (state.tickets.select("id_participant", "id_event", "registration_date")
             .join(state.participant.select("id_participant", "birth_date"), "id_participant")
             .join(showing.select("id_event", "min_age"), "id_event")
             .filter(age_on("birth_date", F.to_date("registration_date")) < F.col("min_age")))
    late = (state.contracts.select("id_sponsor", "id_event", "contract_end_date")
            .join(showing.select("id_event", "event_date"), "id_event")
            .filter(F.col("contract_end_date") < F.col("event_date")))
    mismatch = R.reconcile_booking_totals(state)
    return reduce(DataFrame.unionByName, [
        _violations(exceeds, "showing", ["id_event"], "EXCEEDS_VENUE"),
        _violations(oversold, "showing", ["id_event"], "OVERSOLD"),
        _violations(young, "registration", ["id_participant", "id_event"], "UNDER_AGE"),
        _violations(late, "sponsorship", ["id_sponsor", "id_event"], "ENDS_BEFORE_EVENT"),
        _violations(unborn, "participant", ["id_participant"], "FUTURE_BIRTH_DATE"),
        _violations(mismatch, "booking", ["id_booking"], "TOTAL_MISMATCH"),
    ])


def audit_state(state: State, as_of) -> DataFrame:
    frames = [C.check_rows(state), C.check_unique_keys(state), C.check_foreign_keys(state),
              business_rule_violations(state, as_of)]
    return reduce(DataFrame.unionByName, frames).distinct()


def validate_state(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Audit the whole state and write the violations table."""
    run = Run(spark, "validate_state")
    return run.write("violations", audit_state(load_state(spark, folder), as_of))


def delete_restrict(spark: SparkSession, folder: str) -> DataFrame:
    """Try to delete every parent row; write the parents without the deletable rows."""
    state = load_state(spark, folder)
    run = Run(spark, "delete_restrict")
    decisions = run.write("decisions", C.delete_restrict(state))
    after = C.without_deleted(state, decisions)
    for parent in C.PARENT_TABLES:
        run.write_state_table(parent, after.table(parent))
    return decisions


def delete_users_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Try to erase every account; write accounts and address books without the erased ones."""
    state = load_state(spark, folder)
    run = Run(spark, "delete_users_cascade")
    decisions = run.write("decisions", C.delete_users_cascade(state))
    after = C.without_erased_users(state, decisions)
    run.write_state_table("user_account", after.user_account)
    run.write_state_table("participant", after.participant)
    return decisions


REKEY_OFFSET = 1000000000


def rekey_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Give every odd venue id a new id (+1e9) and carry it to the showings.

    A map that would give two venues one id is refused whole.
    """
    state = load_state(spark, folder)
    run = Run(spark, "rekey_cascade")
    ids = state.venue.select(F.col("id_location").alias("old_id")).distinct()
    mapping = (ids.filter(F.pmod(F.col("old_id"), F.lit(2)) == 1)
               .withColumn("new_id", F.col("old_id") + REKEY_OFFSET))
    mapping = run.write("mapping", mapping)
    if not C.rekey_collisions(state, "venue", mapping).isEmpty():
        mapping = mapping.filter(F.lit(False))
    after = C.rekey_cascade(state, "venue", mapping)
    run.write_state_table("venue", after.venue)
    showing = run.write_state_table("showing", after.showing)
    return showing.select("id_event", "id_location")
