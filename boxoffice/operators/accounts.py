"""Password-hash rotation as a compare-and-set over the accounts table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.operators import ordering
from boxoffice.session import materialize
from boxoffice.sources.tables import State

HASH_LIMIT = 255
FOLD_CHANGES = 1_000  # changes of one account that are handled in one row


def rotate_credentials(state: State, changes: DataFrame, fold_changes: int = FOLD_CHANGES) -> tuple[DataFrame, DataFrame]:
    """Apply ``(request_id, id_user, old_hash, new_hash)`` in request order.

    A change succeeds when the new hash is valid and the old one equals the hash
    stored at that point (exact comparison), so chains a->b, b->c succeed. Returns the
    outcomes and the accounts with their new hashes.

    The changes of one account are folded in one row. An account with more than
    ``fold_changes`` of them is spread over tasks instead.
    """
    changes = changes.select("request_id", "id_user", "old_hash", "new_hash")
    busy = changes.groupBy("id_user").count().where(F.col("count") > fold_changes)
    if busy.isEmpty():
        statuses, hashes = _fold(state, changes)
    else:
        busy = materialize(busy)
        statuses, hashes = _fold(state, changes.join(busy, "id_user", "left_anti"))
        more = _follow(state.user_account.join(busy, "id_user", "left_semi"),
                       materialize(changes.join(busy, "id_user", "left_semi")))
        statuses, hashes = statuses.unionByName(more[0]), hashes.unionByName(more[1])
    outcomes = statuses.select("request_id", (F.col("status") == "UPDATED").alias("accepted"), "status",
                               F.lit(None).cast("bigint").alias("id_booking"))
    accounts = (state.user_account.join(hashes, "id_user", "left")
                .withColumn("password_hash", F.coalesce("_new", "password_hash")).drop("_new"))
    return outcomes, accounts


def _invalid(new_hash: Column) -> Column:
    return new_hash.isNull() | (F.char_length(new_hash) > HASH_LIMIT)


def _follow(accounts: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Statuses and last hashes where an account has too many changes for one row.

    After a hash is set, the next change to succeed is the first later one that expects it. These
    links form chains; the one that begins at the stored hash holds all changes that succeed. It is
    followed by links that span 1, 2, 4, ... changes, so even a long chain takes few rounds.
    """
    valid = changes.where(~_invalid(F.col("new_hash")))
    # Newest first; at one request, the hash it sets comes before the one it expects.
    expects = valid.select("id_user", F.col("old_hash").alias("hash"), (1 - 2 * F.col("request_id")).alias("at"),
                           (-F.col("request_id")).alias("expects"), F.lit(None).cast("bigint").alias("sets"))
    sets = valid.select("id_user", F.col("new_hash").alias("hash"), (-2 * F.col("request_id")).alias("at"),
                        F.lit(None).cast("bigint").alias("expects"), F.col("request_id").alias("sets"))
    stored = accounts.select("id_user", F.col("password_hash").alias("hash"), F.lit(2**63 - 1).alias("at"),
                             F.lit(None).cast("bigint").alias("expects"), F.lit(None).cast("bigint").alias("sets"))
    hashes = expects.unionByName(sets).unionByName(stored).where("hash IS NOT NULL")
    links = materialize(ordering.running_max_before(hashes, ["id_user", "hash"], "at", "expects", "_next")
                        .where("expects IS NULL AND _next IS NOT NULL").select("sets", (-F.col("_next")).alias("next")))
    reached = links.where("sets IS NULL").select(F.col("next").alias("request_id"))
    links = links.where("sets IS NOT NULL")
    while True:
        further = materialize(reached.join(links, F.col("request_id") == F.col("sets")).select(F.col("next").alias("request_id")))
        if further.isEmpty():
            break
        reached = materialize(reached.unionByName(further))
        links = materialize(links.join(links.select(F.col("sets").alias("next"), F.col("next").alias("_after")), "next")
                            .select("sets", F.col("_after").alias("next")))
    decided = changes.join(reached.withColumn("_ok", F.lit(True)), "request_id", "left")
    status = F.when(_invalid(F.col("new_hash")), "INVALID_VALUE").when(F.col("_ok"), "UPDATED").otherwise("MISMATCH")
    return (decided.select("request_id", status.alias("status")),
            decided.where("_ok").groupBy("id_user").agg(F.max_by("new_hash", "request_id").alias("_new")))


def _fold(state: State, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Statuses and last hashes, with each account's changes folded in the JVM in request order."""
    stored = state.user_account.select("id_user", F.col("password_hash").alias("_stored"),
                                       F.lit(True).alias("_known"))
    steps = F.array_sort(F.collect_list(F.struct("request_id", "old_hash", "new_hash")))
    start = F.struct(F.col("_stored").alias("cur"),
                     F.array().cast("array<struct<request_id:bigint,status:string>>").alias("out"))

    def step(acc, r):
        invalid = _invalid(r["new_hash"])
        ok = ~invalid & F.col("_known").isNotNull() & acc["cur"].isNotNull() \
            & (r["old_hash"] == acc["cur"])
        ok = F.coalesce(ok, F.lit(False))
        status = F.when(invalid, "INVALID_VALUE").when(ok, "UPDATED").otherwise("MISMATCH")
        return F.struct(F.when(ok, r["new_hash"]).otherwise(acc["cur"]).alias("cur"),
                        F.concat(acc["out"], F.array(F.struct(r["request_id"].alias("request_id"),
                                                              status.alias("status")))).alias("out"))

    folded = (changes.groupBy("id_user").agg(steps.alias("steps"))
              .join(stored, "id_user", "left")
              .select("id_user", "_known", F.aggregate("steps", start, step).alias("r")))
    return (folded.select(F.explode("r.out").alias("o")).select("o.request_id", "o.status"),
            folded.where("_known").select("id_user", F.col("r.cur").alias("_new")))
