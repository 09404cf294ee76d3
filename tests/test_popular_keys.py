"""Showings and accounts too busy for one task get the same results as others, on made-up requests."""

import random

from boxoffice.operators.accounts import rotate_credentials
from boxoffice.operators.admission import admit_groups
from boxoffice.sources import schemas as S
from boxoffice.sources.tables import State


def serial_admission(groups, free):
    free, seated, out = dict(free), set(), set()
    for request, event, members in sorted(groups):
        people = {(event, m) for m in members}
        accepted = not people or (len(people) <= free[event] and not people & seated)
        if accepted:
            seated |= people
            free[event] -= len(people)
        out.add((request, event, accepted, free[event]))
    return out


def test_groups_of_popular_showings_are_seated_in_request_order(spark):
    draw = random.Random(3)
    free = [(1, 150), (2, 10_000), (3, -2), (4, 3)]
    groups = [(r, draw.choice([1, 1, 2, 3]), draw.sample(range(400), draw.randrange(6))) for r in range(600)]
    groups += [(1000, 4, [1, 2]), (1001, 4, [3, 4]), (1002, 4, [5]), (1003, 4, [])]
    expected = serial_admission(groups, free)
    rows = spark.createDataFrame(groups, "request_id long, id_event long, members array<long>")
    seats = spark.createDataFrame(free, "id_event long, free long")
    for limit in (20, 100_000):
        assert {tuple(r) for r in admit_groups(rows, seats, limit).collect()} == expected


def serial_rotation(changes, hashes):
    hashes, out = dict(hashes), set()
    for request, user, old, new in sorted(changes, key=lambda c: c[0]):
        invalid = new is None or len(new) > 255
        updated = not invalid and old is not None and hashes.get(user) == old
        if updated:
            hashes[user] = new
        out.add((request, updated, "INVALID_VALUE" if invalid else "UPDATED" if updated else "MISMATCH", None))
    return out, hashes


def test_changes_of_busy_accounts_are_chained_in_request_order(spark):
    draw = random.Random(5)
    values = ["a", "b", "c", "A", None, "x" * 256]
    changes = [(r, draw.choice([1, 1, 1, 2, 9]), draw.choice(values[:5]), draw.choice(values)) for r in range(500)]
    changes += [(1000 + i, 3, f"h{i}", f"h{i + 1}") for i in range(100)]
    hashes = {1: "a", 2: "zz", 3: "h0", 4: "d"}
    outcomes, after = serial_rotation(changes, hashes)
    account = spark.createDataFrame([(u, f"{u}@x.org", h, None) for u, h in hashes.items()], S.BY_NAME["user_account"].schema)
    state = State(**{t.name: None for t in S.STATE_TABLES}).with_tables(user_account=account)
    rows = spark.createDataFrame(changes, "request_id long, id_user long, old_hash string, new_hash string")
    for limit in (50, 100_000):
        got, accounts = rotate_credentials(state, rows, limit)
        assert {tuple(r) for r in got.collect()} == outcomes
        assert {r.id_user: r.password_hash for r in accounts.collect()} == after
