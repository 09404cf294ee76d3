"""Batch application of ticket requests: single and group registrations, cancellations.

Each operator takes the state, one batch of one kind of request (one row per
request_id), the business day and the id high-water marks, and returns a
decision table with one row per request. The decisions equal handling the
requests one at a time in request_id order:

* Rules that depend only on the stored state (unknown ids, ownership, age,
  stored duplicates) are joins against per-key facts.
* A later request depends on an earlier one only through seats of the same
  showing and through the same (person, showing) pair. The pair dependency is a
  window over the pair; seats are a running count of *candidates* per showing
  in request order, computed skew-safely (``ordering.running_sum``), because a
  sold-out or otherwise refused request takes no seat.
* Groups go through the seating fold of ``admission``.

New ids are gapless above the high-water marks, in request order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.functions import payloads
from boxoffice.functions.columns import age_on, strict_date
from boxoffice.operators import admission, ordering
from boxoffice.operators import people as P
from boxoffice.session import materialize
from boxoffice.sources.tables import State

PAIR = ["id_participant", "id_event"]


def free_seats(state: State) -> DataFrame:
    """Seats still free per showing: max_seats minus its stored distinct tickets (may be negative)."""
    sold = state.tickets.groupBy("id_event").agg(F.count(F.lit(1)).alias("_sold"))
    return (state.showing.select("id_event", "max_seats").join(sold, "id_event", "left")
            .select("id_event", (F.col("max_seats") - F.coalesce("_sold", F.lit(0)))
                    .cast("bigint").alias("free")))


def _showings(state: State) -> DataFrame:
    return (state.showing.select("id_event", "min_age", F.col("ticket_price").alias("price"),
                                 F.lit(True).alias("_event"))
            .join(free_seats(state), "id_event"))


def _users(state: State) -> DataFrame:
    return state.user_account.select("id_user", F.lit(True).alias("_user")).distinct()


def _held(state: State, pid: str = "id_participant") -> DataFrame:
    return state.tickets.select(F.col("id_participant").alias(pid), "id_event",
                                F.lit(True).alias("_held"))


def _seat_single(r: DataFrame, ident: list[str]) -> DataFrame:
    """Add ``status`` for single-seat requests that passed the checks before the seat test.

    ``r`` has request_id, id_event, free, ``_pre`` (status of an earlier failing
    test), ``_under`` and ``_held``. A *candidate* passes every other test and is
    the first such request for its (person, showing); a request finds the showing
    sold out when the candidates before it fill the free seats.
    """
    ok_other = (F.col("_pre").isNull() & ~F.coalesce(F.col("_under"), F.lit(False))
                & ~F.coalesce(F.col("_held"), F.lit(False)))
    first_ok = F.min(F.when(ok_other, F.col("request_id"))).over(Window.partitionBy(*ident, "id_event"))
    r = materialize(r.withColumn("_cand", (ok_other & (F.col("request_id") == first_ok)).cast("int")))
    r = ordering.running_sum(r, ["id_event"], "request_id", "_cand", "_upto")
    before = F.col("_upto") - F.col("_cand")
    status = (F.when(F.col("_pre").isNotNull(), F.col("_pre"))
              .when(before >= F.col("free"), "SOLD_OUT")
              .when(F.coalesce(F.col("_under"), F.lit(False)), "UNDER_AGE")
              .when(F.col("_cand") == 0, "DUPLICATE"))
    return r.withColumn("status", status).withColumn("accepted", F.col("status").isNull())


def _number_bookings(decided: DataFrame, booking_high_water: int) -> DataFrame:
    decided = materialize(decided)
    acc = decided.filter("accepted").select("request_id")
    ids = ordering.assign_ids(acc, "request_id", booking_high_water, "id_booking")
    return decided.join(ids, "request_id", "left")


def register_existing(state: State, requests: DataFrame, as_of, booking_high_water: int) -> DataFrame:
    """Decisions for registrations of people already in the requesting account's book.

    Columns: request_id, requested_at, accepted, status, id_booking, id_user,
    id_participant, id_event, price.
    """
    owners = state.participant.select("id_participant", F.col("id_user").alias("_owner"),
                                      F.col("birth_date").alias("_birth"))
    r = (requests.select("request_id", "requested_at", "id_event", "id_user", "id_participant")
         .join(_users(state), "id_user", "left").join(owners, "id_participant", "left")
         .join(_showings(state), "id_event", "left").join(_held(state), PAIR, "left"))
    pre = (F.when(F.col("_user").isNull(), "UNKNOWN_USER")
           .when(F.col("_owner").isNull(), "UNKNOWN_PARTICIPANT")
           .when(F.col("_owner") != F.col("id_user"), "NOT_OWNER")
           .when(F.col("_event").isNull(), "UNKNOWN_EVENT"))
    r = (r.withColumn("_pre", pre)
         .withColumn("_under", age_on("_birth", as_of) < F.col("min_age")))
    decided = _seat_single(r, ["id_participant"]).withColumn(
        "status", F.coalesce(F.col("status"), F.lit("REGISTERED")))
    return _number_bookings(decided, booking_high_water).select(
        "request_id", "requested_at", "accepted", "status", "id_booking", "id_user",
        "id_participant", "id_event", "price")


def _bad_name(c: str) -> F.Column:
    return F.col(c).isNull() | (F.col(c) == "") | (F.char_length(F.col(c)) > 50)


def bad_person(birth: str, name: str, surname: str, email: str, as_of) -> tuple[F.Column, F.Column]:
    future = F.col(birth) > F.lit(as_of)
    invalid = (F.col(birth).isNull() | _bad_name(name) | _bad_name(surname)
               | ~F.coalesce(F.col(email).contains("@"), F.lit(False)))
    return future, invalid


def register_new(state: State, requests: DataFrame, as_of, booking_high_water: int,
                 participant_high_water: int) -> DataFrame:
    """Decisions for registrations of a named person, found in or added to the account's book.

    Columns: request_id, requested_at, accepted, status, id_booking, id_user,
    id_participant, id_event, price, created (this request adds the person),
    name, surname, birth, contact_email.
    """
    r = (requests.select("request_id", "requested_at", "id_event", "id_user", "name", "surname",
                         "contact_email", strict_date("birth_date").alias("birth")))
    r = P.resolve_participants(state.participant, r, "birth")
    future, invalid = bad_person("birth", "name", "surname", "contact_email", as_of)
    pre = (F.when(F.col("matches") >= 2, "AMBIGUOUS_PARTICIPANT")
           .when(F.col("_user").isNull(), "UNKNOWN_USER")
           .when(F.col("is_new") & future, "FUTURE_BIRTH_DATE")
           .when(F.col("is_new") & invalid, "INVALID_VALUE")
           .when(F.col("_event").isNull(), "UNKNOWN_EVENT"))
    r = (r.join(_users(state), "id_user", "left").join(_showings(state), "id_event", "left")
         .join(_held(state, "match_id"), ["match_id", "id_event"], "left")
         .withColumn("_pre", pre)
         .withColumn("_under", age_on("birth", as_of) < F.col("min_age")))
    ident = ["id_user", "_ci_name", "_ci_surname", "birth"]
    decided = _seat_single(r, ident)
    first_acc = F.min(F.when(F.col("accepted"), F.col("request_id"))).over(Window.partitionBy(*ident))
    decided = materialize(decided.withColumn(
        "created", F.col("accepted") & F.col("is_new") & (F.col("request_id") == first_acc)))
    creators = ordering.assign_ids(decided.filter("created").select("request_id"), "request_id",
                                   participant_high_water, "_new_pid")
    decided = (decided.join(creators, "request_id", "left")
               .withColumn("_person_new_id", F.max("_new_pid").over(Window.partitionBy(*ident)))
               .withColumn("id_participant", F.when(F.col("accepted"), F.coalesce(
                   "match_id", "_person_new_id")))
               .withColumn("status", F.coalesce(
                   F.col("status"),
                   F.when(F.col("created"), "REGISTERED_NEW").otherwise("REGISTERED_EXISTING"))))
    return _number_bookings(decided, booking_high_water).select(
        "request_id", "requested_at", "accepted", "status", "id_booking", "id_user",
        "id_participant", "id_event", "price", "created", "name", "surname", "birth",
        "contact_email")


def _group_decisions(groups: DataFrame, members_ok: DataFrame, state: State,
                     booking_high_water: int) -> DataFrame:
    """Seat groups that passed their own checks; ``groups`` has request_id, id_event,
    _pre and members (array of person ids, distinct)."""
    ready = groups.filter(F.col("_pre").isNull()).select("request_id", "id_event", "members")
    seated = admission.admit_groups(ready, free_seats(state)).select("request_id", "accepted")
    decided = (groups.join(seated, "request_id", "left")
               .withColumn("accepted", F.coalesce(F.col("accepted"), F.lit(False)))
               .withColumn("status", F.when(F.col("accepted"), "REGISTERED")
                           .otherwise("GROUP_REJECTED")))
    return _number_bookings(decided, booking_high_water)


def register_existing_group_json(state: State, requests: DataFrame, as_of,
                                 booking_high_water: int) -> tuple[DataFrame, DataFrame]:
    """Decisions for groups given as JSON arrays of owned participant ids.

    Returns (decisions, seated members): decisions have request_id, requested_at,
    accepted, status, id_booking, id_user, id_event, price; members have request_id
    and id_participant for every member of an accepted group.
    """
    ids = payloads.id_array("payload")
    r = (requests.select("request_id", "requested_at", "id_event", "id_user", "payload",
                         ids.alias("ids"))
         .join(_users(state), "id_user", "left").join(_showings(state), "id_event", "left"))
    shape_ok = F.col("payload").isNull() | (F.col("ids").isNotNull()
                                            & payloads.all_integers(F.col("ids")))
    owners = state.participant.select(F.col("id_participant").alias("m"),
                                      F.col("id_user").alias("_owner"),
                                      F.col("birth_date").alias("_birth"))
    held = state.tickets.select(F.col("id_participant").alias("m"), "id_event",
                                F.lit(True).alias("_held"))
    member_rows = (r.filter(shape_ok & F.col("ids").isNotNull())
                   .select("request_id", "id_event", "id_user", "min_age", F.explode("ids").alias("m"))
                   .join(owners, "m", "left").join(held, ["m", "id_event"], "left"))
    bad = (F.col("_owner").isNull() | (F.col("_owner") != F.col("id_user"))
           | F.coalesce(F.col("_held"), F.lit(False))
           | F.coalesce(age_on("_birth", as_of) < F.col("min_age"), F.lit(False)))
    member_bad = (member_rows.groupBy("request_id")
                  .agg(F.max(bad.cast("int")).alias("_bad_member")))
    members = F.coalesce(F.col("ids"), F.array().cast("array<bigint>"))
    pre = (F.when(F.col("_user").isNull() | F.col("_event").isNull(), "GROUP_REJECTED")
           .when(~shape_ok, "GROUP_REJECTED")
           .when(F.coalesce(F.col("_bad_member"), F.lit(0)) == 1, "GROUP_REJECTED")
           .when(F.size(F.array_distinct(members)) != F.size(members), "GROUP_REJECTED"))
    groups = materialize(r.join(member_bad, "request_id", "left")
                         .withColumn("_pre", pre).withColumn("members", members))
    decided = _group_decisions(groups, member_rows, state, booking_high_water)
    seated = (decided.filter("accepted")
              .select("request_id", F.explode("members").alias("id_participant")))
    return decided.select("request_id", "requested_at", "accepted", "status", "id_booking",
                          "id_user", "id_event", "price"), seated


def register_group_json(state: State, requests: DataFrame, as_of, booking_high_water: int,
                        participant_high_water: int) -> tuple[DataFrame, DataFrame]:
    """Decisions for groups given as JSON arrays of named people, found or added per member.

    A group is refused whole when its user or showing is unknown, the payload is
    not a JSON array, or any member is ambiguous, invalid, born in the future,
    under age, already holds the showing, or is listed twice; then it must fit
    the free seats (``admission``). Returns (decisions, members) where members of
    accepted groups carry id_participant, created and the person's fields.
    """
    r = (requests.select("request_id", "requested_at", "id_event", "id_user", "payload")
         .join(_users(state), "id_user", "left").join(_showings(state), "id_event", "left"))
    shape_ok = F.col("payload").isNull() | payloads.is_json_array("payload")
    listed = (payloads.people(r.filter(shape_ok & F.col("payload").isNotNull())
                              .select("request_id", "id_event", "id_user", "min_age", "payload"))
              .drop("payload"))
    listed = P.resolve_participants(
        state.participant.join(requests.select("id_user"), "id_user", "left_semi"),
        listed.withColumnRenamed("p_name", "name").withColumnRenamed("p_surname", "surname"),
        "p_dob")
    held = state.tickets.select(F.col("id_participant").alias("match_id"), "id_event",
                                F.lit(True).alias("_held"))
    listed = materialize(listed.join(held, ["match_id", "id_event"], "left"))
    future, invalid = bad_person("p_dob", "name", "surname", "p_email", as_of)
    bad = ((F.col("matches") >= 2) | (F.col("is_new") & (future | invalid))
           | F.coalesce(F.col("_held"), F.lit(False))
           | F.coalesce(age_on("p_dob", as_of) < F.col("min_age"), F.lit(False)))
    ident = ["id_user", "_ci_name", "_ci_surname", "p_dob"]
    # A person not yet stored is identified across the batch by a provisional
    # negative id: their number by the first (request, position) that names them.
    named = (listed.filter(F.col("is_new"))
             .groupBy(*ident).agg(F.min(F.struct("request_id", "pos")).alias("_first"))
             .select(*ident, F.col("_first.request_id").alias("_first_request"), F.col("_first.pos").alias("_first_pos")))
    provisional = ordering.number_positions(named, "_first_request", "_first_pos", "_number").select(*ident, "_number")
    listed = materialize(listed.join(provisional, ident, "left")
              .withColumn("_person", F.coalesce(F.col("match_id"), -F.col("_number"))))
    per_group = (listed.groupBy("request_id")
                 .agg(F.max(bad.cast("int")).alias("_bad_member"),
                      F.count(F.lit(1)).alias("_listed"),
                      F.array_distinct(F.collect_list("_person")).alias("members")))
    pre = (F.when(F.col("_user").isNull() | F.col("_event").isNull(), "GROUP_REJECTED")
           .when(~shape_ok, "GROUP_REJECTED")
           .when(F.coalesce(F.col("_bad_member"), F.lit(0)) == 1, "GROUP_REJECTED")
           .when(F.size(F.col("members")) != F.col("_listed"), "GROUP_REJECTED"))
    groups = materialize(r.join(per_group, "request_id", "left")
              .withColumn("members", F.coalesce(F.col("members"), F.array().cast("array<bigint>")))
              .withColumn("_listed", F.coalesce(F.col("_listed"), F.lit(0)))
              .withColumn("_pre", pre))
    decided = _group_decisions(groups, listed, state, booking_high_water)
    seated = (listed.join(decided.filter("accepted").select("request_id"), "request_id", "left_semi")
              .withColumn("_order", F.struct("request_id", "pos")))
    first = F.min("_order").over(Window.partitionBy("_person"))
    seated = seated.withColumn("created", (F.col("_person") < 0) & (F.col("_order") == first))
    new_ids = ordering.number_positions(
        seated.filter("created").select("request_id", "pos", "_person"), "request_id", "pos", "_number")
    high_water = F.lit(participant_high_water) if isinstance(participant_high_water, int) else participant_high_water
    new_ids = new_ids.select("_person", (high_water + F.col("_number")).alias("_new_pid"))
    seated = (seated.join(new_ids, "_person", "left")
              .withColumn("id_participant", F.coalesce("match_id", "_new_pid"))
              .select("request_id", "pos", "id_participant", "created", "id_user", "name",
                      "surname", F.col("p_dob").alias("birth"), F.col("p_email").alias("contact_email")))
    return decided.select("request_id", "requested_at", "accepted", "status", "id_booking",
                          "id_user", "id_event", "price"), seated


def unregister(state: State, requests: DataFrame) -> DataFrame:
    """Decisions for ticket cancellations; the first request per held ticket deletes it.

    Columns: request_id, accepted, status, id_booking, id_participant, id_event,
    price, removes_person. A person is removed when their last ticket goes; only
    their last accepted request reports it.
    """
    held = state.tickets.select(*PAIR, F.col("id_booking").alias("_booking"),
                                F.col("purchase_price").alias("price"))
    per_person = state.tickets.groupBy("id_participant").agg(F.count(F.lit(1)).alias("_tickets"))
    r = requests.select("request_id", *PAIR).join(held, PAIR, "left")
    first = F.min("request_id").over(Window.partitionBy(*PAIR))
    r = r.withColumn("accepted", F.col("_booking").isNotNull() & (F.col("request_id") == first))
    person = Window.partitionBy("id_participant")
    r = (r.withColumn("_removed", F.sum(F.col("accepted").cast("int")).over(person))
         .withColumn("_last", F.max(F.when(F.col("accepted"), F.col("request_id"))).over(person))
         .join(per_person, "id_participant", "left"))
    removes = F.col("accepted") & (F.col("_removed") == F.col("_tickets")) & \
        (F.col("request_id") == F.col("_last"))
    return r.select("request_id", "accepted",
                    F.when(~F.col("accepted"), "NOT_FOUND")
                    .when(removes, "PARTICIPANT_REMOVED").otherwise("PARTICIPANT_KEPT").alias("status"),
                    F.when(F.col("accepted"), F.col("_booking")).alias("id_booking"),
                    *PAIR, "price", removes.alias("removes_person"))
