"""Group seating as a job over the log's id-list group requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.functions import payloads
from boxoffice.operators import admission
from boxoffice.sources.tables import State, load_state, requests_of


def free_seats(state: State) -> DataFrame:
    """Seats still free per showing: max_seats minus its stored distinct tickets (may be negative)."""
    sold = state.tickets.groupBy("id_event").agg(F.count(F.lit(1)).alias("_sold"))
    return (state.showing.select("id_event", "max_seats").join(sold, "id_event", "left")
            .select("id_event", (F.col("max_seats") - F.coalesce("_sold", F.lit(0)))
                    .cast("bigint").alias("free")))


def admit_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Seat the id-list groups of the log per showing, taking every listed group as otherwise valid."""
    state = load_state(spark, folder)
    ids = payloads.id_array("payload")
    groups = (requests_of(spark, folder, "ticket_requests", "group_ids")
              .select("request_id", "id_event", ids.alias("ids"))
              .filter(F.col("ids").isNotNull() & payloads.all_integers(F.col("ids")))
              .join(state.showing.select("id_event"), "id_event", "left_semi")
              .select("request_id", "id_event", F.array_distinct("ids").alias("members")))
    return admission.admit_groups(groups, free_seats(state))
