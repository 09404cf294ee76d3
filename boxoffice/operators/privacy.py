"""Forgetting the people behind accounts that are no longer in use.

Rows that sales figures need stay under their ids, without anything that tells who the
person was; all other rows go.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.sources.tables import State


def inactive_accounts(state: State, cutoff) -> DataFrame:
    """Accounts without any activity on or after ``cutoff``, and what forgetting them means.

    Activity is the account's registration, a booking of it, a ticket sold to one of its people,
    or the showing of such a ticket. NULL dates and missing showings are no activity. An account
    is ``ERASED`` if it has neither bookings nor people with tickets, otherwise ``ANONYMISED``.
    """
    def since(day: Column | str) -> Column:
        return F.coalesce(F.col(day) >= F.lit(cutoff), F.lit(False))

    def facts(rows: DataFrame, active: Column, account=0, booked=0, kept=0, unused=0) -> DataFrame:
        counts = {"account": account, "booked": booked, "kept": kept, "unused": unused}
        return rows.select("id_user", active.alias("active"),
                           *[(n if isinstance(n, Column) else F.lit(n)).cast("bigint").alias(c) for c, n in counts.items()])

    shown = state.showing.select("id_event", "event_date")
    holders = (state.registration.select("id_participant", "id_event", "registration_date").join(shown, "id_event", "left")
               .groupBy("id_participant").agg(F.bool_or(since("registration_date") | since("event_date")).alias("_active")))
    people = state.participant.select("id_participant", "id_user").join(holders, "id_participant", "left")
    holds = F.col("_active").isNotNull()
    known = reduce(DataFrame.unionByName, [
        facts(state.user_account, since("registration_date"), account=1),
        facts(state.booking, since("booking_date"), booked=1),
        facts(people, F.coalesce("_active", F.lit(False)), kept=holds, unused=~holds)])
    return (known.groupBy("id_user").agg(F.bool_or("active").alias("active"), *[F.sum(c).alias(c) for c in ("account", "booked", "kept", "unused")])
            .where("account > 0 and not active")
            .select("id_user", F.when((F.col("booked") == 0) & (F.col("kept") == 0), "ERASED").otherwise("ANONYMISED").alias("action"),
                    F.col("unused").alias("people_erased"), F.col("kept").alias("people_anonymised")))


def without_forgotten(state: State, accounts: DataFrame) -> State:
    """The state after forgetting ``accounts`` (``id_user`` and ``action``, see ``inactive_accounts``).

    What replaces names and addresses is made from ids, so that logins stay unique and no two people
    of an address book look alike. Addresses end in ``.invalid``, which no mail server serves, and no
    password has the hash ``!``. Of a birth date only the year stays, so that nobody gets younger.
    """
    gone = accounts.select("id_user", F.col("action").alias("_action"))
    forgotten = F.col("_action").isNotNull()

    def replaced(rows: DataFrame, table: str, **values: Column) -> DataFrame:
        return rows.select([F.when(forgotten, values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
                            for c in state.table(table).columns])

    users = state.user_account.join(gone, "id_user", "left").where(~forgotten | (F.col("_action") != "ERASED"))
    holders = state.registration.select("id_participant", F.lit(True).alias("_holds")).distinct()
    people = (state.participant.join(gone, "id_user", "left").join(holders, "id_participant", "left")
              .where(~forgotten | F.col("_holds")))
    return state.with_tables(
        user_account=replaced(users, "user_account", password_hash=F.lit("!"),
                              login_email=F.format_string("account-%d@forgotten.invalid", "id_user")),
        participant=replaced(people, "participant", name=F.lit("Forgotten"), surname=F.format_string("Guest %d", "id_participant"),
                             contact_email=F.format_string("guest-%d@forgotten.invalid", "id_participant"),
                             birth_date=F.trunc("birth_date", "year")))
