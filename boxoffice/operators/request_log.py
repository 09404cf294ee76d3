"""All kinds of ticket requests applied together, each on the state that the earlier ones left.

Requests touch each other in two ways: through the people and tickets of one account, and
through the seats of one showing. Both are followed in turns:

1. Every account takes its requests in order, keeping its address book and tickets in memory.
   Requests listed as *refused* find too few seats. This also tells what each request wants
   from its showing, and which seats it gives back.
2. Every showing takes these wants in order (``seating``), which gives a new list of refused
   requests.

A list that equals the one before it is final. As no request depends on a later one, every turn
settles at least the earliest request that was still wrong, so this ends with the outcome of
handling the requests one at a time. After the first turn only accounts whose refused requests
changed take theirs again; for the others, what happened in their last turn stands.

Requests name people by ids that were known when the log began; a higher id is unknown.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.functions import payloads
from boxoffice.functions.columns import as_date, ci, strict_date
from boxoffice.operators import ordering
from boxoffice.operators.registrations import bad_person, free_seats
from boxoffice.operators.seating import decide_seats
from boxoffice.session import materialize, together
from boxoffice.sources.loading import union_all
from boxoffice.sources.tables import State

REGISTERED = ("REGISTERED", "REGISTERED_NEW", "REGISTERED_EXISTING", "SWAPPED")
CANCELLED = ("PARTICIPANT_REMOVED", "PARTICIPANT_KEPT")
BY_PERSON = ("existing", "swap", "unregister")  # kinds that name one person by id

# One line per person, per stored ticket, per request (``pos`` -1) and per person it names.
LINE = {"account": "bigint", "request_id": "bigint", "pos": "bigint", "kind": "string", "id_event": "bigint", "old_event": "bigint",
        "known_event": "boolean", "fault": "string", "person": "bigint", "who": "bigint", "owned": "boolean", "young": "boolean",
        "new_fault": "string"}
Line = namedtuple("Line", LINE)
PEOPLE, TICKETS = -2, -1  # in place of the request id, so that they come first
REFUSED = -2  # as ``pos`` of a line before a request that finds too few seats

# What happened: to a request, a ticket it issued, a stored ticket, a person it added or a stored person.
EVENTS = {"what": "string", "account": "bigint", "request_id": "bigint", "pos": "bigint", "status": "string", "id_event": "bigint",
          "need": "bigint", "take": "bigint", "freed_event": "bigint", "person": "bigint", "maker": "bigint", "maker_pos": "bigint",
          "issuer": "bigint", "ended": "boolean"}


@dataclass
class Book:
    """One account's people and their tickets. People added by a request are known by it and their place in it."""

    named: dict = field(default_factory=dict)  # who -> people
    tickets: dict = field(default_factory=dict)  # person -> showing -> issuing request, None if stored
    added: dict = field(default_factory=dict)  # person -> who, for people of this log
    issued: list = field(default_factory=list)
    gone: list = field(default_factory=list)

    def add(self, person, who) -> None:
        self.tickets[person] = {}
        if who is not None:
            self.named.setdefault(who, []).append(person)

    def end_ticket(self, person, event: int):
        issuer = self.tickets[person].pop(event)
        self.gone.append((person, event, issuer))
        return issuer

    def remove(self, person) -> None:
        del self.tickets[person]
        for people in self.named.values():
            if person in people:
                people.remove(person)


def _single(book: Book, head: Line, line: Line, refused: bool) -> tuple[str, int, int, object]:
    """Status, needed and taken seats, and the person (None: to be added) of a request for one seat."""
    swap = head.kind == "swap"
    if head.kind == "new":
        people = book.named.get(line.who, []) if line.who is not None else []
        person = people[0] if people else None
        fault = ("AMBIGUOUS_PARTICIPANT" if len(people) > 1 else head.fault or (None if people else line.new_fault))
        done = "REGISTERED_EXISTING" if people else "REGISTERED_NEW"
    else:
        person, done = line.person, "SWAPPED" if swap else "REGISTERED"
        fault = head.fault or ("UNKNOWN_PARTICIPANT" if person not in book.tickets else None if line.owned else "NOT_OWNER")
    fault = fault or (None if head.known_event else "UNKNOWN_EVENT")
    if fault:
        return (fault if fault in ("TITLE_DIFFERS", "PRICE_DIFFERS") or not swap else "SWAP_REJECTED"), 0, 0, person
    late = "UNDER_AGE" if line.young else "DUPLICATE" if head.id_event in book.tickets.get(person, ()) else None
    status = "SOLD_OUT" if refused else late or done
    return ("SWAP_REJECTED" if swap and status != done else status), 1, 0 if late else 1, person


def _group(book: Book, head: Line, lines: list[Line], refused: bool) -> tuple[str, int, int, list]:
    people, listed, ok = [], set(), not head.fault
    for line in lines:
        if head.kind == "group":
            found = book.named.get(line.who, []) if line.who is not None else []
            person, key = (found[0] if found else None), line.who
            ok = ok and len(found) < 2 and bool(found or not line.new_fault)
        else:
            person = key = line.person
            ok = ok and person in book.tickets and bool(line.owned)
        ok = ok and key not in listed and not line.young and head.id_event not in book.tickets.get(person, ())
        if not ok:
            return "GROUP_REJECTED", 0, 0, []
        listed.add(key)
        people.append(person)
    return ("GROUP_REJECTED" if refused or not ok else "REGISTERED"), len(people) if ok else 0, len(people) if ok else 0, people


def _apply(book: Book, head: Line, lines: list[Line], refused: bool) -> dict:
    """Handle one request; returns what happened to it."""
    out = {"what": "request", "account": head.account, "request_id": head.request_id, "id_event": head.id_event, "need": 0, "take": 0}
    event, number = head.id_event, head.request_id
    if head.kind == "unregister":
        person = lines[0].person
        if event not in book.tickets.get(person, ()):
            return out | {"status": "NOT_FOUND"}
        out |= {"freed_event": event, "person": person if isinstance(person, int) else None, "issuer": book.end_ticket(person, event)}
        last = not book.tickets[person]
        if last:
            book.remove(person)
        return out | {"status": CANCELLED[0] if last else CANCELLED[1]}
    if head.kind in ("group", "group_ids"):
        status, need, take, people = _group(book, head, lines, refused)
    else:
        status, need, take, person = _single(book, head, lines[0], refused)
        people = [person]
    if status in REGISTERED:
        for line, person in zip(lines, people):
            if person is None:
                person = (number, line.pos)
                book.add(person, line.who)
                book.added[person] = line.who
            book.tickets[person][event] = number
            book.issued.append((person, event, number, line.pos))
            if head.kind == "swap" and head.old_event in book.tickets[person]:
                book.end_ticket(person, head.old_event)
                out["freed_event"] = head.old_event
    return out | {"status": status, "need": need, "take": take}


def _changes(book: Book, account: int, stored: set) -> Iterator[dict]:
    """Tickets and people that the account gained and lost."""
    def named(person) -> dict:
        return {"person": person} if isinstance(person, int) else {"maker": person[0], "maker_pos": person[1]}

    ended = {(p, e, issuer) for p, e, issuer in book.gone}
    for person, event, number, pos in book.issued:
        yield {"what": "issued", "account": account, "request_id": number, "pos": pos, "id_event": event,
               "ended": (person, event, number) in ended} | named(person)
    for person, event, issuer in book.gone:
        if issuer is None:
            yield {"what": "ended", "account": account, "id_event": event} | named(person)
    for person in book.added:
        yield {"what": "added", "account": account, "ended": person not in book.tickets} | named(person)
    for person in stored - set(book.tickets):
        yield {"what": "removed", "account": account, "person": person}


def _rows(batch: pa.RecordBatch) -> Iterator[Line]:
    return map(Line._make, zip(*(column.to_pandas(integer_object_nulls=True).tolist() for column in batch.columns)))


def _events(happened: list[dict]) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    return pa.RecordBatch.from_arrays([pa.array([e.get(c) for e in happened], kinds[t]) for c, t in EVENTS.items()], names=list(EVENTS))


def _take_requests(lines: DataFrame, refused: DataFrame | None, with_changes: bool = True) -> DataFrame:
    """What happens when every account takes its requests in order, with some refused for lack of seats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, account, stored, request, out, full = Book(), None, set(), [], [], None

        def finish_request() -> None:
            if request:
                out.append(_apply(book, request[0], request[1:], request[0].request_id == full))
                request.clear()

        for batch in batches:
            for line in _rows(batch):
                if line.account != account or line.pos < 0:
                    finish_request()
                if line.account != account:
                    if with_changes:
                        out.extend(_changes(book, account, stored))
                    book, account, stored = Book(), line.account, set()
                if line.request_id == PEOPLE:
                    book.add(line.person, line.who)
                    stored.add(line.person)
                elif line.request_id == TICKETS:
                    book.tickets[line.person][line.id_event] = None
                elif line.pos == REFUSED:
                    full = line.request_id
                else:
                    request.append(line)
            if len(out) > 10_000:
                yield _events(out)
                out.clear()
        finish_request()
        if with_changes:
            out.extend(_changes(book, account, stored))
        yield _events(out)

    if refused is not None:
        lines = lines.unionByName(refused.select("account", "request_id", F.lit(REFUSED).cast("bigint").alias("pos")), allowMissingColumns=True)
    ordered = together(lines, "account").sortWithinPartitions("account", "request_id", "pos", "person", "id_event")
    return ordered.mapInArrow(run, ", ".join(f"{c} {t}" for c, t in EVENTS.items()))


def _event() -> Column:
    """The showing that a request wants or gives up a ticket for."""
    return F.when(F.col("kind") == "swap", F.col("new_id_event")).otherwise(F.col("id_event"))


def _account() -> Column:
    """The account whose address book a request is about; one that nobody owns has a number of its own."""
    return F.coalesce(F.when(F.col("kind").isin(*BY_PERSON), F.col("owner")).otherwise(F.col("id_user")), -F.col("request_id"))


def _heads(state: State, requests: DataFrame, owners: DataFrame) -> DataFrame:
    """One line per request with the tests that do not depend on other requests.

    ``owners`` has the ``request_id`` of requests that name one person by id, and that person's ``owner``.
    """
    shows = state.showing.select("id_event", "title", "ticket_price", F.lit(True).alias("known_event"))
    old = shows.select(F.col("id_event").alias("old_id_event"), F.col("title").alias("_title"), F.col("ticket_price").alias("_price"))
    users = state.user_account.select("id_user", F.lit(True).alias("_user")).distinct()
    swap, group = F.col("kind") == "swap", F.col("kind").isin("group", "group_ids")
    ids = payloads.id_array("payload")
    shape = F.col("payload").isNull() | F.when(F.col("kind") == "group", payloads.is_json_array("payload")).otherwise(
        ids.isNotNull() & payloads.all_integers(ids))
    # Payloads are long, so they are judged before the joins. Ids that only some kinds have are looked up
    # for these alone, since all requests without one would meet in one task.
    judged = requests.select("request_id", "kind", _event().alias("id_event"), "id_user", "id_participant", "old_id_event",
                             F.when(group, F.coalesce(shape, F.lit(False))).alias("_shape"))
    rows = judged.drop("_shape")
    by_person = (rows.where(swap).join(old, "old_id_event", "left")
                 .unionByName(rows.where("kind = 'existing'").join(users, "id_user", "left"), allowMissingColumns=True)
                 .unionByName(rows.where("kind = 'unregister'"), allowMissingColumns=True).join(owners, "request_id", "left"))
    others = judged.where(~F.coalesce(F.col("kind").isin(*BY_PERSON), F.lit(False))).join(users, "id_user", "left")
    rows = by_person.unionByName(others, allowMissingColumns=True).join(shows, "id_event", "left")
    fault = (F.when(swap & (ci("_title") != ci("title")), "TITLE_DIFFERS").when(swap & (F.col("_price") != F.col("ticket_price")), "PRICE_DIFFERS")
             .when(group & (F.col("_user").isNull() | F.col("known_event").isNull() | ~F.col("_shape")), "GROUP_REJECTED")
             .when(F.col("kind").isin("new", "existing") & F.col("_user").isNull(), "UNKNOWN_USER"))
    return rows.select(_account().alias("account"), "request_id", F.lit(-1).cast("bigint").alias("pos"), "kind", "id_event",
                       F.col("old_id_event").alias("old_event"), F.coalesce("known_event", F.lit(False)).alias("known_event"), fault.alias("fault"))


def named_people(requests: DataFrame, *columns: str) -> DataFrame:
    """Everyone whom requests give by name: request_id, pos, name, surname, birth, email and the given columns of the request."""
    listed = payloads.people(requests.where("kind = 'group'").select("request_id", *columns, "payload"))
    single = requests.where("kind = 'new'").select("request_id", *columns, F.lit(0).cast("bigint").alias("pos"), "name", "surname",
                                                   strict_date("birth_date").alias("birth"), F.col("contact_email").alias("email"))
    return listed.select("request_id", *columns, "pos", F.col("p_name").alias("name"), F.col("p_surname").alias("surname"),
                         F.col("p_dob").alias("birth"), F.col("p_email").alias("email")).unionByName(single)


def request_lines(state: State, requests: DataFrame, as_of, known_people: int) -> DataFrame:
    """Everything an account needs to take its requests: its people, their tickets, the requests and whom they name."""
    latest_birth = state.showing.select("id_event", F.add_months(as_date(as_of), (-12 * F.col("min_age")).cast("int")).alias("latest_birth"))
    owners = state.participant.select("id_participant", F.col("id_user").alias("owner"), "birth_date").where(F.col("id_participant") <= known_people)
    by_person = F.col("kind").isin(*BY_PERSON)
    named = named_people(requests, "kind", "id_event", "id_user")
    future, invalid = bad_person("birth", "name", "surname", "email", as_of)
    named = (named.withColumn("account", F.coalesce("id_user", -F.col("request_id"))).join(latest_birth, "id_event", "left")
             .withColumn("new_fault", F.when(future, "FUTURE_BIRTH_DATE").when(invalid, "INVALID_VALUE"))
             .withColumn("young", F.coalesce(F.col("birth") > F.col("latest_birth"), F.lit(False))))

    asked = ["request_id", "kind", "id_user"]
    listed = payloads.ids(requests.where("kind = 'group_ids'").select(*asked, "id_event", "payload")).select(
        *asked, "id_event", "pos", F.col("member").alias("person")).unionByName(
        requests.where(by_person).select(*asked, _event().alias("id_event"), F.lit(0).cast("bigint").alias("pos"), F.col("id_participant").alias("person")))
    listed = (listed.join(latest_birth, "id_event", "left")
              .join(owners.withColumnRenamed("id_participant", "person"), "person", "left")
              .withColumn("account", _account())
              .withColumn("owned", (F.col("owner") == F.col("id_user")) | F.col("kind").isin("swap", "unregister"))
              .withColumn("young", F.coalesce(F.col("birth_date") > F.col("latest_birth"), F.lit(False)))
              .withColumn("person", F.when(F.col("owner").isNotNull(), F.col("person"))))

    named = materialize(named.select("account", "name", "surname", "birth", "request_id", "pos", "kind", "id_event", "young", "new_fault"))
    listed = materialize(listed)
    # Of an address book, only people matter whom a request may mean: by their id, or by a name with their birth date.
    # Stored people without an id stay too, since requests for unknown people have none either.
    by_id = listed.select(F.col("person").alias("id_participant")).distinct().withColumn("_by_id", F.lit(True))
    by_name = named.select("account", F.col("birth").alias("birth_date")).distinct().withColumn("_by_name", F.lit(True))
    books = (state.participant.withColumnRenamed("id_user", "account").join(by_id, "id_participant", "left")
             .join(by_name, ["account", "birth_date"], "left").where("_by_id or _by_name or id_participant is null"))
    books = materialize(books.select(
        "account", F.col("id_participant").alias("person"), "name", "surname", F.col("birth_date").alias("birth"),
        F.lit(PEOPLE).cast("bigint").alias("request_id"), F.lit(0).cast("bigint").alias("pos"), F.lit("person").alias("kind")))
    # The same person in requests and address books gets the same number. Dealt by account, rows are
    # compared as text only with others of their account and birth date.
    everyone = named.unionByName(books, allowMissingColumns=True).repartition("account")
    same = Window.partitionBy("account", "birth", ci("name"), ci("surname"))
    complete = F.col("name").isNotNull() & F.col("surname").isNotNull() & F.col("birth").isNotNull()
    everyone = everyone.withColumn("who", F.when(complete, F.min(F.xxhash64("name", "surname", "birth")).over(same)))
    tickets = state.registration.join(books.select("account", F.col("person").alias("id_participant")), "id_participant").select(
        "account", F.lit(TICKETS).cast("bigint").alias("request_id"), F.lit(0).cast("bigint").alias("pos"), F.lit("ticket").alias("kind"),
        "id_event", F.col("id_participant").alias("person"))

    heads = _heads(state, requests, listed.where(by_person).select("request_id", "owner"))
    lines = everyone.unionByName(heads, allowMissingColumns=True).unionByName(listed, allowMissingColumns=True).unionByName(
        tickets, allowMissingColumns=True)
    return materialize(lines.select(*[F.col(c).cast(t).alias(c) for c, t in LINE.items()]))


def _actions(happened: DataFrame) -> DataFrame:
    """What requests want from showings, and the seats they give back."""
    zero = F.lit(0).cast("bigint")
    wants = happened.where("what = 'request' and (need > 0 or freed_event is not null)").select("account", "request_id", F.explode(F.array(
        F.struct("id_event", "need", "take", zero.alias("give")),
        F.struct(F.col("freed_event").alias("id_event"), zero.alias("need"), zero.alias("take"), F.lit(1).cast("bigint").alias("give")))).alias("action"))
    return wants.select("account", "request_id", "action.*").where("id_event is not null and need + give > 0")


def apply_requests(state: State, requests: DataFrame, as_of, known_people: int) -> DataFrame:
    """What happened to every request, ticket and person (``EVENTS``); see ``new_state``."""
    lines = request_lines(state, requests, as_of, known_people)
    free = free_seats(state)
    wanted = lines.where("request_id >= 0 and pos >= 0 and kind != 'unregister'").groupBy("id_event").agg(F.count("*").alias("wanted"))
    tight = materialize(wanted.join(free, "id_event").where("wanted > free").select("id_event", "free"))

    turns = [materialize(_take_requests(lines, None))]
    actions = materialize(_actions(turns[0]).join(tight.select("id_event"), "id_event", "left_semi"))
    request, refused, again = ["account", "request_id"], None, []
    while True:
        last, refused = refused, materialize(decide_seats(actions, tight).where("refused").select(*request))
        changed = refused if last is None else refused.unionByName(last).groupBy(*request).count().where("count = 1")
        changed = materialize(changed.select("account").distinct())
        if changed.isEmpty():
            break
        again.append(changed.withColumn("turn", F.lit(len(turns))))
        turns.append(materialize(_take_requests(lines.join(changed, "account", "left_semi"), refused.join(changed, "account", "left_semi"))))
        actions = materialize(actions.join(changed, "account", "left_anti").unionByName(_actions(turns[-1])))
    return _last_turns(turns, again) if again else turns[0]


def _last_turns(turns: list[DataFrame], again: list[DataFrame]) -> DataFrame:
    """What happened to each account in its last turn; ``again`` lists the accounts of every turn after the first."""
    last = union_all(again).groupBy("account").agg(F.max("turn").alias("last"))
    happened = union_all([rows.withColumn("turn", F.lit(n)) for n, rows in enumerate(turns)])
    return materialize(happened.join(last, "account", "left").where(F.col("turn") == F.coalesce("last", F.lit(0))).select(*EVENTS))


def new_state(state: State, requests: DataFrame, happened: DataFrame, last_booking: int, last_person: int) -> tuple[State, DataFrame]:
    """The state after the requests, and their outcomes.

    New bookings and people get ids above the given ones, in request order. A booking's total is
    that of the tickets it still has; tickets cost what their showing costs now.
    """
    done = happened.where("what = 'request'")
    accepted = F.col("status").isin(*REGISTERED)
    times = requests.select("request_id", F.col("requested_at").alias("registration_date"))
    bookings = ordering.assign_ids(done.where(accepted).select("request_id", F.col("account").alias("id_user")), "request_id", last_booking, "id_booking")
    added = happened.where("what = 'added'").select("maker", "maker_pos", "account", "ended")
    people = ordering.number_positions(added, "maker", "maker_pos", "number").withColumn("new_id", F.col("number") + last_person)
    bookings, people = materialize(bookings.join(times, "request_id")), materialize(people)

    # Tickets gained and lost change several tables, so both are written down once.
    prices = state.showing.select("id_event", F.col("ticket_price").alias("purchase_price"))
    issued = (happened.where("what = 'issued' and not ended").select("request_id", "id_event", "person", "maker", "maker_pos")
              .join(people.select("maker", "maker_pos", "new_id"), ["maker", "maker_pos"], "left")
              .join(bookings, "request_id").join(prices, "id_event")
              .withColumn("id_participant", F.coalesce("person", "new_id")))
    issued = materialize(issued.select("request_id", *state.registration.columns))
    pair = ["id_participant", "id_event"]
    ended = happened.where("what = 'ended'").select(F.col("person").alias("id_participant"), "id_event")
    given_up = materialize(state.tickets.join(ended, pair, "left_semi").select(*pair, "id_booking", "purchase_price"))
    registration = state.registration.join(given_up.select(*pair), pair, "left_anti").unionByName(issued.drop("request_id"))

    totals = issued.groupBy("request_id").agg(F.sum("purchase_price").alias("total"))
    new = bookings.join(totals, "request_id", "left").select(
        "id_booking", F.col("registration_date").alias("booking_date"), F.coalesce("total", F.lit(0)).alias("total_amount"), "id_user")
    minus = given_up.groupBy("id_booking").agg(F.sum("purchase_price").alias("minus"))
    kept = state.booking.join(minus, "id_booking", "left").withColumn("total_amount", F.col("total_amount") - F.coalesce("minus", F.lit(0)))
    booking = kept.drop("minus").unionByName(new)

    names = named_people(requests).withColumnsRenamed({"request_id": "maker", "pos": "maker_pos"})
    newcomers = people.where("not ended").join(names, ["maker", "maker_pos"]).select(
        F.col("new_id").alias("id_participant"), "name", "surname", F.col("birth").alias("birth_date"), F.col("email").alias("contact_email"),
        F.col("account").alias("id_user"))
    removed = happened.where("what = 'removed'").select(F.col("person").alias("id_participant"))
    participant = state.participant.join(removed, "id_participant", "left_anti").unionByName(newcomers)

    stored = given_up.select(F.col("id_participant").alias("person"), "id_event", F.col("id_booking").alias("_stored"))
    issuer = bookings.select(F.col("request_id").alias("issuer"), F.col("id_booking").alias("_issued"))
    cancelled = F.col("status").isin(*CANCELLED)
    outcomes = (done.join(bookings.select("request_id", "id_booking"), "request_id", "left").join(issuer, "issuer", "left").join(stored, ["person", "id_event"], "left")
                .join(requests.select("request_id", "kind"), "request_id")
                .select("request_id", "kind", (accepted | cancelled).alias("accepted"), "status",
                        F.when(cancelled, F.coalesce("_issued", "_stored")).otherwise(F.col("id_booking")).alias("id_booking")))
    return state.with_tables(registration=registration, booking=booking, participant=participant), outcomes
