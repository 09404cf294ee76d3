"""Matching named people against the address books of the requesting accounts.

Two entries are the same person when they share the account and birth date
and their name and surname are equal ignoring case and accents (not trailing
spaces). The match is an equi-join on collated keys, partitioned by account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.columns import ci

PERSON_KEY = ["id_user", "birth_date", "_ci_name", "_ci_surname"]


def with_person_key(df: DataFrame, name: str = "name", surname: str = "surname") -> DataFrame:
    return df.withColumn("_ci_name", ci(name)).withColumn("_ci_surname", ci(surname))


def address_book_matches(participant: DataFrame) -> DataFrame:
    """Per person key: how many stored entries match and the smallest id."""
    return (with_person_key(participant.filter(
                F.col("name").isNotNull() & F.col("surname").isNotNull()
                & F.col("birth_date").isNotNull() & F.col("id_user").isNotNull()))
            .groupBy(*PERSON_KEY)
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.min("id_participant").alias("_match_id")))


def resolve_participants(participant: DataFrame, requests: DataFrame,
                         birth_col: str = "birth") -> DataFrame:
    """Requests with ``matches``, ``id_participant`` (exactly one match) and ``is_new``.

    ``requests`` carries id_user, name, surname and a parsed date column ``birth_col``.
    """
    keyed = with_person_key(requests).withColumn("birth_date", F.col(birth_col))
    found = keyed.join(address_book_matches(participant), PERSON_KEY, "left")
    n = F.coalesce(F.col("matches"), F.lit(0)).cast("bigint")
    return (found.withColumn("matches", n)
            .withColumn("match_id", F.when(n == 1, F.col("_match_id")))
            .withColumn("is_new", n == 0)
            .drop("_match_id", "birth_date"))


def ambiguous_participants(participant: DataFrame) -> DataFrame:
    """Sets of two or more address-book entries of one account that are the same person."""
    keyed = with_person_key(participant.filter(
        F.col("name").isNotNull() & F.col("surname").isNotNull()
        & F.col("birth_date").isNotNull() & F.col("id_user").isNotNull()))
    return (keyed.groupBy(*PERSON_KEY)
            .agg(F.array_sort(F.collect_list("id_participant")).alias("ids"))
            .filter(F.size("ids") >= 2)
            .select(F.col("ids")[0].alias("first_id"), "id_user", "birth_date",
                    F.size("ids").cast("bigint").alias("size"), "ids"))
