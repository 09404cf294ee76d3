"""Seating whole groups in request order (all or nothing per group).

A group of ``size`` distinct people is admitted to a showing when ``size`` seats
are still free and none of its members is in a group admitted earlier; a
refused group takes no seats, so a later smaller group may still fit. A running
sum cannot express this (it would refuse that smaller group), so it is a fold,
but the fold only runs where it matters:

* a showing whose whole demand fits into its free seats admits every group that
  shares no member with another group of that showing at once; only groups with
  shared members are folded, and they are few;
* only showings with more demand than free seats fold all their groups, one
  showing per task, over compact rows (request id, size, member ids);
* a showing with more than ``FOLD_GROUPS`` groups to fold is not held by one task:
  its groups are seated in rounds over all tasks.

Seats left after each decision come from a skew-safe running sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.operators import ordering
from boxoffice.operators.seating import decide_seats
from boxoffice.session import materialize, together

FOLD_GROUPS = 50_000  # groups of one showing that a task takes in at once
FOLD_SCHEMA = "request_id bigint, accepted boolean"


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serial admission of groups that come showing by showing, in request order; ``free`` is NULL when seats never bind."""
    showing, free, seated = None, None, set()
    for batch in batches:
        accepted = []
        columns = (batch[c].to_pandas(integer_object_nulls=True).tolist() for c in ("id_event", "size", "members", "free"))
        for event, size, members, bound in zip(*columns):
            if event != showing:
                showing, free, seated = event, bound, set()
            people = set() if members is None else set(members.tolist())
            fits = free is None or (size is not None and size <= free)
            accepted.append(size == 0 or (fits and not people & seated))
            if accepted[-1]:
                seated |= people
                if free is not None:
                    free -= size
        yield pa.RecordBatch.from_arrays([batch["request_id"], pa.array(accepted, pa.bool_())], names=["request_id", "accepted"])


def _seat_in_rounds(groups: DataFrame) -> DataFrame:
    """Serial admission of popular showings' groups, as ``request_id, accepted``.

    Every round refuses groups that name someone of an earlier group accepted in the last round,
    and seats the others. A verdict is final once those of all earlier groups are, so the rounds
    end, with the serial result. They are about as many as groups hang together in a row by members.
    """
    key = ["id_event", "request_id"]
    people = groups.select(*key, F.explode("members").alias("m"))
    shared = people.groupBy("id_event", "m").count().where("count > 1")
    people = materialize(people.join(shared, ["id_event", "m"], "left_semi"))
    free = groups.select("id_event", "free").distinct()
    verdicts = groups.select(*key, F.lit(True).alias("accepted"))
    while True:
        first = (people.join(verdicts.where("accepted"), key, "left_semi")
                 .groupBy("id_event", "m").agg(F.min("request_id").alias("first")))
        named = (people.join(first, ["id_event", "m"]).where("first < request_id")
                 .select(*key, F.lit(True).alias("named")).distinct())
        marked = materialize(groups.select(*key, "size").join(named, key, "left"))
        need = F.when(F.col("named"), 0).otherwise(F.col("size"))
        seats = decide_seats(marked.select(*key, need.alias("need"), need.alias("take"), F.lit(0).alias("give")), free)
        decided = materialize(seats.join(marked, key).select(
            *key, (~F.col("refused") & F.col("named").isNull()).alias("accepted")))
        if decided.join(verdicts.withColumnRenamed("accepted", "last"), key).where("accepted != last").isEmpty():
            return decided.select("request_id", "accepted")
        verdicts = decided


def admit_groups(groups: DataFrame, free_seats: DataFrame, fold_groups: int = FOLD_GROUPS) -> DataFrame:
    """Decide ``groups`` (request_id, id_event, members array<bigint>) against
    ``free_seats`` (id_event, free). Returns request_id, id_event, accepted, seats_left.

    ``members`` holds distinct ids; the group size is their number.
    """
    g = groups.select("request_id", "id_event", "members",
                      F.size("members").cast("bigint").alias("size"))
    demand = g.groupBy("id_event").agg(F.sum("size").alias("_demand"))
    ev = (demand.join(free_seats, "id_event", "left")
          .select("id_event", "free", (F.col("_demand") <= F.col("free")).alias("_roomy")))
    g = materialize(g.join(ev, "id_event"))

    member_rows = g.select("request_id", "id_event", F.explode("members").alias("m"))
    shared_members = (member_rows.groupBy("id_event", "m").count().filter(F.col("count") > 1)
                      .select("id_event", "m"))
    overlapping = (member_rows.join(shared_members, ["id_event", "m"], "left_semi")
                   .select("request_id").distinct().withColumn("_overlaps", F.lit(True)))
    g = materialize(g.join(overlapping, "request_id", "left")
                    .withColumn("_overlaps", F.coalesce("_overlaps", F.lit(False))))

    direct = g.filter(F.col("_roomy") & ~F.col("_overlaps")).select(
        "request_id", F.lit(True).alias("accepted"))
    to_fold = g.filter(~F.col("_roomy") | F.col("_overlaps"))
    popular = to_fold.groupBy("id_event").count().where(F.col("count") > fold_groups)
    if popular.isEmpty():
        decided = direct
    else:
        popular = materialize(popular)
        decided = direct.unionByName(_seat_in_rounds(to_fold.join(popular, "id_event", "left_semi")))
        to_fold = to_fold.join(popular, "id_event", "left_anti")
    bound = F.when(F.col("_roomy"), F.lit(None)).otherwise(F.col("free")).cast("bigint")
    folded = (together(to_fold.select("request_id", "id_event", "size", "members", bound.alias("free")), "id_event")
              .sortWithinPartitions("id_event", "request_id").mapInArrow(_fold, FOLD_SCHEMA))
    decided = decided.unionByName(folded)

    taken = materialize(g.select("request_id", "id_event", "size", "free")
             .join(decided, "request_id")
             .withColumn("_taken", F.when(F.col("accepted"), F.col("size")).otherwise(F.lit(0))))
    return (ordering.running_sum(taken, ["id_event"], "request_id", "_taken", "_used")
            .select("request_id", "id_event", "accepted",
                    (F.col("free") - F.col("_used")).cast("bigint").alias("seats_left")))
