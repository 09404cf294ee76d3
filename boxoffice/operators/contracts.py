"""Batch application of sponsorship requests: add, amend and cancel contracts.

Each operator takes the state, a batch of one kind of request (one row per
request_id) and the business day, and returns one outcome per request plus the
new contract table. The result equals applying the requests one at a time in
request_id order; the order only matters between requests of one
(sponsor, showing) pair, so every window is partitioned by that pair.
``decide_log`` takes requests of all kinds together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.functions.columns import as_date
from boxoffice.operators import ordering
from boxoffice.sources import schemas as S
from boxoffice.sources.tables import State

PAIR = ["id_sponsor", "id_event"]
TERMS = ["contract_value", "contract_start_date", "contract_end_date", "sponsor_level"]


def _outcomes(df: DataFrame, accepted_status: str) -> DataFrame:
    return df.select("request_id", (F.col("status") == accepted_status).alias("accepted"),
                     "status", F.lit(None).cast("bigint").alias("id_booking"))


def _invalid(value: str, start: str, end: str, level: str) -> F.Column:
    return (F.col(value).isNull() | (F.abs(F.col(value)) >= S.MONEY_LIMIT)
            | F.col(start).isNull() | F.col(end).isNull()
            | (F.coalesce(F.char_length(F.col(level)), F.lit(0)) > 50))


def cancel_sponsorships(state: State, requests: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """An open contract ends on ``as_of``, unless that is before the showing or the contract start.

    A refused cancel changes nothing and an accepted one leaves the end on
    ``as_of``, so every request is decided against the stored contract alone.
    """
    a = as_date(as_of)
    stored = state.contracts.select(*PAIR, "contract_start_date", "contract_end_date")
    days = state.showing.select("id_event", "event_date")
    status = (F.when(F.col("contract_end_date").isNull() | (F.col("contract_end_date") < a), "NOT_FOUND")
              .when(a < F.col("event_date"), "ENDS_BEFORE_EVENT")
              .when(a < F.col("contract_start_date"), "ENDS_BEFORE_START")
              .otherwise("CANCELLED"))
    decided = (requests.select("request_id", *PAIR).join(stored, PAIR, "left")
               .join(days, "id_event", "left").withColumn("status", status))
    cancelled = decided.filter(F.col("status") == "CANCELLED").select(*PAIR).distinct() \
        .withColumn("_cancel", F.lit(True))
    contracts = (state.contracts.join(cancelled, PAIR, "left")
                 .withColumn("contract_end_date",
                             F.when(F.col("_cancel"), a).otherwise(F.col("contract_end_date")))
                 .drop("_cancel"))
    return _outcomes(decided, "CANCELLED"), contracts


def add_sponsorships(state: State, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert the first valid request per new pair; later ones find the contract already there."""
    stored = state.contracts.select(*PAIR).withColumn("_stored", F.lit(True))
    days = state.showing.select("id_event", "event_date", F.lit(True).alias("_event"))
    sponsors = state.sponsor.select("id_sponsor", F.lit(True).alias("_sponsor")).distinct()
    own = (F.when(F.col("contract_end_date") < F.col("event_date"), "ENDS_BEFORE_EVENT")
           .when(_invalid("contract_value", "contract_start_date", "contract_end_date",
                          "sponsor_level"), "INVALID_VALUE")
           .when(F.col("contract_end_date") < F.col("contract_start_date"), "ENDS_BEFORE_START")
           .when(F.col("_sponsor").isNull(), "UNKNOWN_SPONSOR")
           .when(F.col("_event").isNull(), "UNKNOWN_EVENT"))
    pair = Window.partitionBy(*PAIR)
    decided = (requests.join(stored, PAIR, "left").join(days, "id_event", "left")
               .join(sponsors, "id_sponsor", "left")
               .withColumn("_own", own)
               .withColumn("_first_ok", F.min(F.when(F.col("_own").isNull(), F.col("request_id")))
                           .over(pair))
               .withColumn("status",
                           F.when(F.col("_stored") | (F.col("request_id") > F.col("_first_ok")),
                                  "ALREADY_EXISTS")
                           .when(F.col("_own").isNotNull(), F.col("_own"))
                           .otherwise("ADDED")))
    added = decided.filter(F.col("status") == "ADDED").select(
        *PAIR, "contract_value", "contract_start_date", "contract_end_date", "sponsor_level")
    contracts = state.sponsorship.unionByName(added)
    return _outcomes(decided, "ADDED"), contracts


def update_sponsorships(state: State, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace value, dates and level of stored contracts; the last valid request per pair wins."""
    stored = state.contracts.select(*PAIR).withColumn("_stored", F.lit(True))
    days = state.showing.select("id_event", "event_date")
    status = (F.when(F.col("_stored").isNull(), "NOT_FOUND")
              .when(F.col("contract_end_date") < F.col("event_date"), "ENDS_BEFORE_EVENT")
              .when(_invalid("contract_value", "contract_start_date", "contract_end_date",
                             "sponsor_level"), "INVALID_VALUE")
              .when(F.col("contract_end_date") < F.col("contract_start_date"), "ENDS_BEFORE_START")
              .otherwise("UPDATED"))
    decided = (requests.join(stored, PAIR, "left").join(days, "id_event", "left")
               .withColumn("status", status))
    fields = ["contract_value", "contract_start_date", "contract_end_date", "sponsor_level"]
    last = (decided.filter(F.col("status") == "UPDATED")
            .groupBy(*PAIR)
            .agg(F.max_by(F.struct(*[F.col(c).alias(f"_n_{c}") for c in fields]),
                          F.col("request_id")).alias("_n"))
            .select(*PAIR, "_n.*", F.lit(True).alias("_matched")))
    contracts = (state.sponsorship.join(last, PAIR, "left")
                 .select(*PAIR, *[F.when(F.col("_matched"), F.col(f"_n_{c}"))
                                  .otherwise(F.col(c)).alias(c) for c in fields]))
    return _outcomes(decided, "UPDATED"), contracts


def decide_log(state: State, requests: DataFrame, as_of) -> DataFrame:
    """Requests of all kinds, each decided on the contracts that the earlier ones left.

    No request removes a contract, so a pair has one from its first valid addition on. Additions
    and amendments set all terms anew, and a cancellation leaves the end on ``as_of``, where a
    repeated one finds the contract open again. Hence a cancellation only depends on the last
    terms set before it, which ``ordering`` finds without gathering a busy pair in one task.
    Adds ``status``, ``stored`` (the pair has a stored contract) and ``sets_terms``.
    """
    a = as_date(as_of)
    stored = state.contracts.select(*PAIR, F.struct(
        F.lit(-1).cast("bigint").alias("request_id"), F.col("contract_start_date").alias("begins"),
        F.col("contract_end_date").alias("ends")).alias("_stored"))
    days = state.showing.select("id_event", "event_date", F.lit(True).alias("_event"))
    sponsors = state.sponsor.select("id_sponsor", F.lit(True).alias("_sponsor")).distinct()
    adds = F.col("kind") == "add"
    fault = (F.when(F.col("contract_end_date") < F.col("event_date"), "ENDS_BEFORE_EVENT")
             .when(_invalid(*TERMS), "INVALID_VALUE")
             .when(F.col("contract_end_date") < F.col("contract_start_date"), "ENDS_BEFORE_START")
             .when(adds & F.col("_sponsor").isNull(), "UNKNOWN_SPONSOR")
             .when(adds & F.col("_event").isNull(), "UNKNOWN_EVENT"))
    rows = (requests.filter(F.col("kind").isin("add", "update", "cancel"))
            .join(stored, PAIR, "left").join(days, "id_event", "left").join(sponsors, "id_sponsor", "left")
            .withColumn("_fault", F.when(F.col("kind") != "cancel", fault)))
    first = rows.filter(adds & F.col("_fault").isNull()).groupBy(*PAIR).agg(F.min("request_id").alias("_added"))
    rows = rows.join(first, PAIR, "left")
    exists = F.col("_stored").isNotNull() | F.coalesce(F.col("request_id") > F.col("_added"), F.lit(False))
    status = (F.when(adds & exists, "ALREADY_EXISTS").when(~adds & ~exists, "NOT_FOUND")
              .when(F.col("_fault").isNotNull(), F.col("_fault")).when(adds, "ADDED")
              .when(F.col("kind") == "update", "UPDATED"))
    terms = F.struct("request_id", F.col("contract_start_date").alias("begins"), F.col("contract_end_date").alias("ends"))
    rows = (rows.withColumn("status", status)
            .withColumn("sets_terms", F.coalesce(F.col("status").isin("ADDED", "UPDATED"), F.lit(False)))
            .withColumn("_terms", F.when(F.col("sets_terms"), terms)))
    rows = ordering.running_max_before(rows, PAIR, "request_id", "_terms", "_latest")
    current = F.coalesce("_latest", "_stored")
    cancel = (F.when(current["ends"] < a, "NOT_FOUND").when(a < F.col("event_date"), "ENDS_BEFORE_EVENT")
              .when(a < current["begins"], "ENDS_BEFORE_START").otherwise("CANCELLED"))
    return rows.select("request_id", "kind", *PAIR, *TERMS, F.coalesce("status", cancel).alias("status"),
                       F.col("_stored").isNotNull().alias("stored"), "sets_terms")


def contracts_after_log(state: State, decisions: DataFrame, as_of) -> DataFrame:
    """The contract table after the requests decided by ``decide_log``."""
    set_at, ended_at = (F.when(c, F.col("request_id")) for c in (F.col("sets_terms"), F.col("status") == "CANCELLED"))
    last = (decisions.filter("sets_terms or status = 'CANCELLED'").groupBy(*PAIR, "stored")
            .agg(F.max_by(F.struct(*TERMS), set_at).alias("_new"),
                 (F.max(ended_at) > F.coalesce(F.max(set_at), F.lit(-1))).alias("_ended"))
            .withColumn("_ended", F.coalesce("_ended", F.lit(False))))

    def terms(old) -> list[F.Column]:
        new = {c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(old(c)) for c in TERMS}
        new["contract_end_date"] = F.when(F.col("_ended"), as_date(as_of)).otherwise(new["contract_end_date"])
        return [c.alias(name) for name, c in new.items()]

    kept = state.sponsorship.join(last.drop("stored"), PAIR, "left").select(*PAIR, *terms(F.col))
    return kept.unionByName(last.filter("not stored").select(*PAIR, *terms(lambda c: F.lit(None))))
