"""Keys, NULLs, domains, row checks and references as set-based audits.

Each audit returns ``(table_name, row_key, rule, detail)`` rows, one per broken
rule and row. A table is scanned once for all tests that look at single rows: the failed
ones are gathered into an array and exploded, instead of one scan per column. Deletes and
re-keys that the store would cascade or refuse are applied to whole tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.columns import ci, is_time_of_day, row_key
from boxoffice.session import deal
from boxoffice.sources import schemas as S
from boxoffice.sources.tables import State

AUDIT_COLUMNS = ["table_name", "row_key", "rule", "detail"]
LARGE_TABLES = ("user_account", "participant", "booking", "registration")  # their keys are dealt over all tasks


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


Test = tuple[str, str, Column]  # rule, detail and failing condition


def _failures(state: State, tests: dict[str, list[Test]]) -> DataFrame:
    """One row per stored row and test that it fails, from one scan of each table."""
    frames = []
    for name, of_table in tests.items():
        failed = F.array_compact(F.array(*[F.when(t, F.struct(F.lit(rule).alias("rule"), F.lit(detail).alias("detail")))
                                           for rule, detail, t in of_table]))
        any_failed = reduce(lambda a, b: a | b, [F.coalesce(t, F.lit(False)) for _, _, t in of_table])
        frames.append(state.table(name).filter(any_failed)
                      .select(F.lit(name).alias("table_name"), row_key(*S.BY_NAME[name].primary_key).alias("row_key"),
                              F.explode(failed).alias("failed"))
                      .select("table_name", "row_key", "failed.*"))
    return _union(frames).distinct()


def not_null_tests(table: S.Table) -> list[Test]:
    return [("NOT_NULL", c.name, F.col(c.name).isNull()) for c in table.columns if c.required]


def domain_tests(table: S.Table) -> list[Test]:
    tests = []
    for c in table.columns:
        x = F.col(c.name)
        if c.dtype == S.LONG:
            tests.append(("DOMAIN", c.name, (x < 0) | (x > S.UINT_MAX)))
        elif c.dtype == S.MONEY:
            tests.append(("DOMAIN", c.name, F.abs(x) >= S.MONEY_LIMIT))
        elif c.is_time:
            tests.append(("DOMAIN", c.name, ~is_time_of_day(x)))
        elif c.max_len is not None:
            tests.append(("DOMAIN", c.name, F.char_length(x) > c.max_len))
    return tests


def row_tests(table: S.Table) -> list[Test]:
    return [("CHECK", detail, F.expr(failing)) for name, detail, failing in ROW_CHECKS if name == table.name]


def check_not_null(state: State) -> DataFrame:
    return _failures(state, {t.name: not_null_tests(t) for t in S.STATE_TABLES})


def check_column_domains(state: State) -> DataFrame:
    return _failures(state, {t.name: domain_tests(t) for t in S.STATE_TABLES})


def check_row_predicates(state: State) -> DataFrame:
    return _failures(state, {t.name: row_tests(t) for t in S.STATE_TABLES if row_tests(t)})


def check_rows(state: State) -> DataFrame:
    """The audits for NULLs, column domains and row checks in one pass."""
    return _failures(state, {t.name: not_null_tests(t) + domain_tests(t) + row_tests(t) for t in S.STATE_TABLES})


def _key_columns(cols: tuple[str, ...]) -> list[Column]:
    return [ci(c).alias(f"_k{i}") if c in S.CI_TEXT_KEYS else F.col(c).alias(f"_k{i}")
            for i, c in enumerate(cols)]


def _clashes(df: DataFrame, table: S.Table, detail: str, cols: tuple[str, ...]) -> DataFrame:
    """Rows sharing ``cols`` with another row; NULL key parts never clash."""
    keyed = (df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
             .select(*_key_columns(cols), row_key(*table.primary_key).alias("row_key")))
    knames = [f"_k{i}" for i in range(len(cols))]
    keyed = deal(keyed, *knames) if table.name in LARGE_TABLES else keyed
    shared = keyed.groupBy(*knames).count().filter(F.col("count") >= 2).drop("count")
    return (keyed.join(shared, knames, "left_semi")
            .select(F.lit(table.name).alias("table_name"), "row_key",
                    F.lit("UNIQUE").alias("rule"), F.lit(detail).alias("detail"))
            .distinct())


def _repeated(df: DataFrame, table: S.Table) -> DataFrame:
    """Primary keys that several rows have. NULL key parts never clash."""
    keys = df.select(*table.primary_key).dropna()
    keys = deal(keys, *table.primary_key) if table.name in LARGE_TABLES else keys
    return (keys.groupBy(*table.primary_key).count().where("count > 1")
            .select(F.lit(table.name).alias("table_name"), row_key(*table.primary_key).alias("row_key"),
                    F.lit("UNIQUE").alias("rule"), F.lit("primary").alias("detail")))


def check_unique_keys(state: State) -> DataFrame:
    frames = []
    for t in S.STATE_TABLES:
        df = state.table(t.name)
        frames.append(_repeated(df, t))
        for detail, cols in t.unique_keys.items():
            frames.append(_clashes(df, t, detail, cols))
    return _union(frames)


ROW_CHECKS: tuple[tuple[str, str, str], ...] = (
    ("showing", "ticket_price", "ticket_price < 0"),
    ("user_account", "login_email", "NOT contains(login_email, '@')"),
    ("participant", "contact_email", "NOT contains(contact_email, '@')"),
    ("sponsorship", "contract_dates", "contract_end_date < contract_start_date"),
)


def check_foreign_keys(state: State) -> DataFrame:
    frames = []
    for child, col, parent, pcol in S.FOREIGN_KEYS:
        parents = state.table(parent).select(F.col(pcol).alias(col))
        children = state.table(child).select(*{col: 0, **dict.fromkeys(S.BY_NAME[child].primary_key)}).filter(F.col(col).isNotNull())
        frames.append(
            (deal(children, col) if child in LARGE_TABLES else children)
            .join(parents, col, "left_anti")
            .select(F.lit(child).alias("table_name"),
                    row_key(*S.BY_NAME[child].primary_key).alias("row_key"),
                    F.lit("FOREIGN_KEY").alias("rule"), F.lit(col).alias("detail"))
            .distinct())
    return _union(frames)


def restricting_children(parent: str) -> list[tuple[str, str]]:
    return [(child, col) for child, col, p, _ in S.FOREIGN_KEYS
            if p == parent and (child, col) not in S.CASCADING_KEYS]


PARENT_TABLES = ("venue", "sponsor", "showing", "user_account", "participant", "booking")


def delete_restrict(state: State, parents: tuple[str, ...] = PARENT_TABLES) -> DataFrame:
    """For every row of the parent tables: may it be deleted, and which child tables block it."""
    frames = []
    for parent in parents:
        pk = S.BY_NAME[parent].primary_key[0]
        refs = _union([state.table(child).select(F.col(col).alias("id"))
                       .filter(F.col("id").isNotNull()).distinct()
                       .withColumn("child", F.lit(child))
                       for child, col in restricting_children(parent)])
        blocked = refs.groupBy("id").agg(F.array_sort(F.collect_set("child")).alias("blocked_by"))
        frames.append(
            state.table(parent).select(F.col(pk).alias("id")).distinct()
            .join(blocked, "id", "left")
            .select(F.lit(parent).alias("table_name"), "id",
                    F.col("blocked_by").isNull().alias("deletable"),
                    F.coalesce(F.col("blocked_by"), F.array().cast("array<string>"))
                    .alias("blocked_by")))
    return _union(frames)


def without_deleted(state: State, decisions: DataFrame) -> State:
    """The state with every deletable parent row of ``decisions`` removed."""
    changed = {}
    for parent in PARENT_TABLES:
        pk = S.BY_NAME[parent].primary_key[0]
        gone = (decisions.filter((F.col("table_name") == parent) & F.col("deletable"))
                .select(F.col("id").alias(pk)))
        changed[parent] = state.table(parent).join(gone, pk, "left_anti")
    return state.with_tables(**changed)


def delete_users_cascade(state: State) -> DataFrame:
    """Erase accounts with their address books unless bookings or held tickets block them."""
    booked = state.booking.select("id_user").distinct().withColumn("_booked", F.lit(True))
    holders = (state.registration.select("id_participant").distinct()
               .join(state.participant.select("id_participant", "id_user"), "id_participant")
               .select("id_user").distinct().withColumn("_holds", F.lit(True)))
    people = (state.participant.select("id_user", "id_participant").distinct()
              .groupBy("id_user").agg(F.count(F.lit(1)).alias("_people")))
    reason = (F.when(F.col("_booked"), "HAS_BOOKING")
              .when(F.col("_holds"), "HAS_TICKET"))
    return (state.user_account.select("id_user").distinct()
            .join(booked, "id_user", "left").join(holders, "id_user", "left")
            .join(people, "id_user", "left")
            .withColumn("reason", reason)
            .select("id_user", F.col("reason").isNull().alias("erased"), "reason",
                    F.when(F.col("reason").isNull(), F.coalesce(F.col("_people"), F.lit(0)))
                    .otherwise(F.lit(0)).cast("bigint").alias("participants_removed")))


def without_erased_users(state: State, decisions: DataFrame) -> State:
    gone = decisions.filter("erased").select("id_user")
    return state.with_tables(
        user_account=state.user_account.join(gone, "id_user", "left_anti"),
        participant=state.participant.join(gone, "id_user", "left_anti"))


def rekey_collisions(state: State, parent: str, mapping: DataFrame) -> DataFrame:
    """New parent ids that more than one row would receive (an empty result means the map is safe)."""
    pk = S.BY_NAME[parent].primary_key[0]
    ids = (state.table(parent).select(F.col(pk).alias("old_id")).distinct()
           .join(mapping, "old_id", "left")
           .select(F.coalesce("new_id", "old_id").alias("new_id")))
    return ids.groupBy("new_id").count().filter(F.col("count") > 1)


def rekey_cascade(state: State, parent: str, mapping: DataFrame) -> State:
    """Carry ``(old_id, new_id)`` changes of a parent's key to the parent and every child."""
    pk = S.BY_NAME[parent].primary_key[0]
    m = mapping.select("old_id", "new_id")

    def rekey(df: DataFrame, col: str) -> DataFrame:
        cols = df.columns
        return (df.join(m.withColumnRenamed("old_id", col), col, "left")
                .withColumn(col, F.coalesce("new_id", col)).select(*cols))

    changed = {parent: rekey(state.table(parent), pk)}
    for child, col, p, _ in S.FOREIGN_KEYS:
        if p == parent:
            changed[child] = rekey(changed.get(child, state.table(child)), col)
    return state.with_tables(**changed)
