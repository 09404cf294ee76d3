"""A one-request-at-a-time model of the batch operators, in plain Python.

It reads the tables with pandas and applies requests in request_id order with
dictionaries, the way the operational store would; the Spark operators must
produce the same outcomes.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata

import pandas as pd


def ci(s):
    if s is None:
        return None
    s = s.translate(str.maketrans("øØłŁ", "oOlL"))
    s = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))
    return s.lower()


def age(birth, as_of):
    if birth is None:
        return None
    return as_of.year - birth.year - (1 if (as_of.month, as_of.day) < (birth.month, birth.day) else 0)


def strict_date(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _none(v):
    return None if v is None or (isinstance(v, float) and v != v) or v is pd.NaT else v


def _rows(folder, name):
    df = pd.read_parquet(f"{folder}/{name}.parquet")
    return [{k: _none(v) for k, v in r.items()} for r in df.to_dict("records")]


def _date(v):
    return v.date() if isinstance(v, (pd.Timestamp, dt.datetime)) else v


class Store:
    def __init__(self, folder):
        self.users = {r["id_user"]: r for r in _rows(folder, "user_account")}
        self.people = {r["id_participant"]: dict(r, birth_date=_date(r["birth_date"]))
                       for r in _rows(folder, "participant")}
        self.shows = {r["id_event"]: dict(r, event_date=_date(r["event_date"]))
                      for r in _rows(folder, "showing")}
        self.tickets = {(r["id_participant"], r["id_event"]) for r in _rows(folder, "registration")}
        self.sold = {}
        for _, e in self.tickets:
            self.sold[e] = self.sold.get(e, 0) + 1
        self.max_booking = max([r["id_booking"] for r in _rows(folder, "booking")] or [0])
        self.max_pid = max(list(self.people) or [0])

    def new_booking(self):
        self.max_booking += 1
        return self.max_booking

    def matches(self, user, name, surname, birth):
        if birth is None or name is None or surname is None:
            return []
        return [pid for pid, p in self.people.items()
                if p["id_user"] == user and p["birth_date"] == birth
                and p["name"] is not None and p["surname"] is not None
                and ci(p["name"]) == ci(name) and ci(p["surname"]) == ci(surname)]

    def ticket_rules(self, pid, birth, e):
        s = self.shows.get(e)
        if s is None:
            return "UNKNOWN_EVENT"
        if self.sold.get(e, 0) >= s["max_seats"]:
            return "SOLD_OUT"
        if age(birth, AS_OF[0]) is not None and age(birth, AS_OF[0]) < s["min_age"]:
            return "UNDER_AGE"
        if pid is not None and (pid, e) in self.tickets:
            return "DUPLICATE"
        return None

    def add_ticket(self, pid, e):
        self.tickets.add((pid, e))
        self.sold[e] = self.sold.get(e, 0) + 1


AS_OF = [dt.date(2026, 6, 1)]


def requests(folder, log, *kinds):
    seen, out = set(), []
    for r in sorted(_rows(folder, log), key=lambda r: r["request_id"]):
        if r["request_id"] in seen or (kinds and r["kind"] not in kinds):
            continue
        seen.add(r["request_id"])
        out.append(r)
    return out


def register_existing(folder, as_of):
    AS_OF[0] = as_of
    st, out = Store(folder), {}
    for r in requests(folder, "ticket_requests", "existing"):
        p = st.people.get(r["id_participant"])
        if r["id_user"] not in st.users:
            status = "UNKNOWN_USER"
        elif p is None:
            status = "UNKNOWN_PARTICIPANT"
        elif p["id_user"] != r["id_user"]:
            status = "NOT_OWNER"
        else:
            status = st.ticket_rules(r["id_participant"], p["birth_date"], r["id_event"])
        if status is None:
            st.add_ticket(r["id_participant"], r["id_event"])
            out[r["request_id"]] = (True, "REGISTERED", st.new_booking())
        else:
            out[r["request_id"]] = (False, status, None)
    return out


def _valid_new(name, surname, birth, email):
    bad = lambda x: x is None or x == "" or len(x) > 50
    return not (birth is None or bad(name) or bad(surname) or email is None or "@" not in email)


def register_new(folder, as_of):
    AS_OF[0] = as_of
    st, out = Store(folder), {}
    stored_ids = set(st.people)
    for r in requests(folder, "ticket_requests", "new"):
        birth = strict_date(r["birth_date"])
        m = st.matches(r["id_user"], r["name"], r["surname"], birth)
        stored_m = [x for x in m if x in stored_ids]
        is_new = not stored_m
        if len(m) >= 2:
            status = "AMBIGUOUS_PARTICIPANT"
        elif r["id_user"] not in st.users:
            status = "UNKNOWN_USER"
        elif is_new and birth is not None and birth > as_of:
            status = "FUTURE_BIRTH_DATE"
        elif is_new and not _valid_new(r["name"], r["surname"], birth, r["contact_email"]):
            status = "INVALID_VALUE"
        else:
            status = st.ticket_rules(m[0] if m else None, birth, r["id_event"])
        if status is None:
            if m:
                pid, status = m[0], "REGISTERED_EXISTING"
            else:
                st.max_pid += 1
                pid, status = st.max_pid, "REGISTERED_NEW"
                st.people[pid] = {"id_user": r["id_user"], "name": r["name"],
                                  "surname": r["surname"], "birth_date": birth}
            st.add_ticket(pid, r["id_event"])
            out[r["request_id"]] = (True, status, st.new_booking())
        else:
            out[r["request_id"]] = (False, status, None)
    return out


def _json(payload):
    try:
        return json.loads(payload)
    except (TypeError, ValueError):
        return None


def register_existing_group_json(folder, as_of):
    st, out = Store(folder), {}
    for r in requests(folder, "ticket_requests", "group_ids"):
        e, s = r["id_event"], st.shows.get(r["id_event"])
        ok = r["id_user"] in st.users and s is not None
        ids = []
        if ok and r["payload"] is not None:
            arr = _json(r["payload"])
            if not isinstance(arr, list):
                ok = False
            else:
                for x in arr:
                    if isinstance(x, bool) or not (isinstance(x, int) or (isinstance(x, str) and re.fullmatch(r"-?[0-9]{1,19}", x))):
                        ok = False
                        break
                    ids.append(int(x))
        if ok:
            ok = len(set(ids)) == len(ids)
        if ok:
            for pid in ids:
                p = st.people.get(pid)
                if p is None or p["id_user"] != r["id_user"] or (pid, e) in st.tickets \
                        or age(p["birth_date"], as_of) < s["min_age"]:
                    ok = False
                    break
        if ok and ids and st.sold.get(e, 0) + len(ids) > s["max_seats"]:
            ok = False
        if ok:
            for pid in ids:
                st.add_ticket(pid, e)
            out[r["request_id"]] = (True, "REGISTERED", st.new_booking())
        else:
            out[r["request_id"]] = (False, "GROUP_REJECTED", None)
    return out


def register_group_json(folder, as_of):
    st, out = Store(folder), {}
    stored_ids = set(st.people)
    for r in requests(folder, "ticket_requests", "group"):
        e, s = r["id_event"], st.shows.get(r["id_event"])
        ok = r["id_user"] in st.users and s is not None
        members = []
        if ok and r["payload"] is not None:
            arr = _json(r["payload"])
            if not isinstance(arr, list):
                ok = False
            else:
                for x in arr:
                    x = x if isinstance(x, dict) else {}
                    txt = lambda k: None if x.get(k) is None else (x[k] if isinstance(x[k], str) else json.dumps(x[k]))
                    members.append((txt("name"), txt("surname"), strict_date(txt("dob")), txt("email")))
        plan = []
        if ok:
            keys = set()
            for name, surname, birth, email in members:
                m = st.matches(r["id_user"], name, surname, birth)
                stored_m = [x for x in m if x in stored_ids]
                key = (ci(name), ci(surname), birth)
                if len(m) >= 2 or key in keys:
                    ok = False
                    break
                keys.add(key)
                if not stored_m and (not _valid_new(name, surname, birth, email) or birth > as_of):
                    ok = False
                    break
                pid = m[0] if m else None
                if (pid is not None and (pid, e) in st.tickets) or age(birth, as_of) < s["min_age"]:
                    ok = False
                    break
                plan.append((pid, name, surname, birth))
        if ok and plan and st.sold.get(e, 0) + len(plan) > s["max_seats"]:
            ok = False
        if ok:
            for pid, name, surname, birth in plan:
                if pid is None:
                    st.max_pid += 1
                    pid = st.max_pid
                    st.people[pid] = {"id_user": r["id_user"], "name": name, "surname": surname,
                                      "birth_date": birth}
                st.add_ticket(pid, e)
            out[r["request_id"]] = (True, "REGISTERED", st.new_booking())
        else:
            out[r["request_id"]] = (False, "GROUP_REJECTED", None)
    return out


def unregister(folder):
    st, out = Store(folder), {}
    booking = {(r["id_participant"], r["id_event"]): r["id_booking"] for r in _rows(folder, "registration")}
    for r in requests(folder, "ticket_requests", "unregister"):
        key = (r["id_participant"], r["id_event"])
        if key not in st.tickets:
            out[r["request_id"]] = (False, "NOT_FOUND", None)
            continue
        st.tickets.discard(key)
        left = any(p == key[0] for p, _ in st.tickets)
        out[r["request_id"]] = (True, "PARTICIPANT_KEPT" if left else "PARTICIPANT_REMOVED", booking[key])
    return out


def contracts(folder, kind, as_of):
    return contract_log(folder, as_of, kind)[0]


def contract_log(folder, as_of, *kinds):
    """Outcomes and the contracts left after requests of some or all kinds."""
    stored = {(r["id_sponsor"], r["id_event"]): dict(r) for r in _rows(folder, "sponsorship")}
    sponsors = {r["id_sponsor"] for r in _rows(folder, "sponsor")}
    shows = {r["id_event"]: _date(r["event_date"]) for r in _rows(folder, "showing")}
    out = {}
    for r in requests(folder, "contract_requests", *kinds):
        kind = r["kind"]
        key = (r["id_sponsor"], r["id_event"])
        day = shows.get(r["id_event"])
        c = stored.get(key)
        start, end, value, level = (r["contract_start_date"], r["contract_end_date"],
                                    r["contract_value"], r["sponsor_level"])
        invalid = value is None or abs(value) >= 10 ** 8 or start is None or end is None \
            or (level is not None and len(level) > 50)
        if kind == "cancel":
            if c is None or c["contract_end_date"] < as_of:
                st = "NOT_FOUND"
            elif day is not None and as_of < day:
                st = "ENDS_BEFORE_EVENT"
            elif as_of < c["contract_start_date"]:
                st = "ENDS_BEFORE_START"
            else:
                st = "CANCELLED"
                c["contract_end_date"] = as_of
        elif kind == "add":
            if c is not None:
                st = "ALREADY_EXISTS"
            elif end is not None and day is not None and end < day:
                st = "ENDS_BEFORE_EVENT"
            elif invalid:
                st = "INVALID_VALUE"
            elif end < start:
                st = "ENDS_BEFORE_START"
            elif r["id_sponsor"] not in sponsors:
                st = "UNKNOWN_SPONSOR"
            elif day is None:
                st = "UNKNOWN_EVENT"
            else:
                st = "ADDED"
                stored[key] = {**dict(zip(("id_sponsor", "id_event"), key)), "contract_value": value, "sponsor_level": level,
                               "contract_start_date": start, "contract_end_date": end}
        else:
            if c is None:
                st = "NOT_FOUND"
            elif end is not None and day is not None and end < day:
                st = "ENDS_BEFORE_EVENT"
            elif invalid:
                st = "INVALID_VALUE"
            elif end < start:
                st = "ENDS_BEFORE_START"
            else:
                st = "UPDATED"
                c.update(contract_value=value, sponsor_level=level, contract_start_date=start, contract_end_date=end)
        ok = st in ("CANCELLED", "ADDED", "UPDATED")
        out[r["request_id"]] = (ok, st, None)
    return out, stored


def rotate_credentials(folder):
    hashes = {r["id_user"]: r["password_hash"] for r in _rows(folder, "user_account")}
    out = {}
    for r in requests(folder, "credential_changes"):
        new = r["new_hash"]
        if new is None or len(new) > 255:
            out[r["request_id"]] = (False, "INVALID_VALUE", None)
        elif r["id_user"] in hashes and hashes[r["id_user"]] == r["old_hash"]:
            hashes[r["id_user"]] = new
            out[r["request_id"]] = (True, "UPDATED", None)
        else:
            out[r["request_id"]] = (False, "MISMATCH", None)
    return out


def swap_event_date(folder, as_of):
    st, out = Store(folder), {}
    for r in requests(folder, "ticket_requests", "swap"):
        o, n = st.shows.get(r["old_id_event"]), st.shows.get(r["new_id_event"])
        pid = r["id_participant"]
        p = st.people.get(pid)
        if o is not None and n is not None and ci(o["title"]) != ci(n["title"]):
            out[r["request_id"]] = (False, "TITLE_DIFFERS", None)
            continue
        if o is not None and n is not None and o["ticket_price"] != n["ticket_price"]:
            out[r["request_id"]] = (False, "PRICE_DIFFERS", None)
            continue
        e = r["new_id_event"]
        if p is None or n is None or st.sold.get(e, 0) >= n["max_seats"] \
                or age(p["birth_date"], as_of) < n["min_age"] or (pid, e) in st.tickets:
            out[r["request_id"]] = (False, "SWAP_REJECTED", None)
            continue
        st.add_ticket(pid, e)
        b = st.new_booking()
        old = (pid, r["old_id_event"])
        if old in st.tickets:
            st.tickets.discard(old)
            st.sold[old[1]] -= 1
        out[r["request_id"]] = (True, "SWAPPED", b)
    return out


class Log(Store):
    """All kinds of ticket requests in one order, each on the state left by the earlier ones."""

    def __init__(self, folder, as_of):
        super().__init__(folder)
        AS_OF[0] = as_of
        self.known = self.max_pid
        self.bookings = {r["id_booking"]: [r["total_amount"], r["id_user"]] for r in _rows(folder, "booking")}
        self.held = {(r["id_participant"], r["id_event"]): (r["id_booking"], r["purchase_price"]) for r in _rows(folder, "registration")}
        self.books = {}
        for pid, p in self.people.items():
            self.books.setdefault(p["id_user"], []).append(pid)

    def matches(self, user, name, surname, birth):
        if None in (birth, name, surname):
            return []
        key = (ci(name), ci(surname), birth)
        return [pid for pid in self.books.get(user, []) if pid in self.people and self.people[pid]["name"] is not None
                and self.people[pid]["surname"] is not None
                and (ci(self.people[pid]["name"]), ci(self.people[pid]["surname"]), self.people[pid]["birth_date"]) == key]

    def person(self, pid):
        return self.people.get(pid) if pid is not None and pid <= self.known else None

    def book(self, user, event, people):
        b, price = self.new_booking(), self.shows[event]["ticket_price"]
        self.bookings[b] = [price * len(people), user]
        for pid in people:
            self.add_ticket(pid, event)
            self.held[pid, event] = (b, price)
        return b

    def create(self, user, name, surname, birth, email):
        self.max_pid += 1
        self.people[self.max_pid] = {"id_participant": self.max_pid, "id_user": user, "name": name, "surname": surname,
                                     "birth_date": birth, "contact_email": email}
        self.books.setdefault(user, []).append(self.max_pid)
        return self.max_pid

    def give_up(self, pid, event):
        b, price = self.held.pop((pid, event))
        self.tickets.discard((pid, event))
        self.sold[event] -= 1
        self.bookings[b][0] -= price
        return b

    def handle(self, r):
        return getattr(self, r["kind"])(r)

    def existing(self, r):
        p = self.person(r["id_participant"])
        status = ("UNKNOWN_USER" if r["id_user"] not in self.users else "UNKNOWN_PARTICIPANT" if p is None
                  else "NOT_OWNER" if p["id_user"] != r["id_user"]
                  else self.ticket_rules(r["id_participant"], p["birth_date"], r["id_event"]))
        return (False, status, None) if status else (True, "REGISTERED", self.book(r["id_user"], r["id_event"], [r["id_participant"]]))

    def new(self, r):
        birth = strict_date(r["birth_date"])
        m = self.matches(r["id_user"], r["name"], r["surname"], birth)
        status = ("AMBIGUOUS_PARTICIPANT" if len(m) > 1 else "UNKNOWN_USER" if r["id_user"] not in self.users
                  else "FUTURE_BIRTH_DATE" if not m and birth is not None and birth > AS_OF[0]
                  else "INVALID_VALUE" if not m and not _valid_new(r["name"], r["surname"], birth, r["contact_email"])
                  else self.ticket_rules(m[0] if m else None, birth, r["id_event"]))
        if status:
            return False, status, None
        pid = m[0] if m else self.create(r["id_user"], r["name"], r["surname"], birth, r["contact_email"])
        return True, "REGISTERED_EXISTING" if m else "REGISTERED_NEW", self.book(r["id_user"], r["id_event"], [pid])

    def group(self, r):
        return self._group(r, named=True)

    def group_ids(self, r):
        return self._group(r, named=False)

    def _group(self, r, named):
        no = (False, "GROUP_REJECTED", None)
        show, e = self.shows.get(r["id_event"]), r["id_event"]
        listed = [] if r["payload"] is None else _json(r["payload"])
        if r["id_user"] not in self.users or show is None or not isinstance(listed, list):
            return no
        people, keys = [], set()
        for x in listed:
            if named:
                x = x if isinstance(x, dict) else {}
                name, surname, dob, email = (None if x.get(k) is None else x[k] if isinstance(x[k], str) else json.dumps(x[k])
                                             for k in ("name", "surname", "dob", "email"))
                birth = strict_date(dob)
                m = self.matches(r["id_user"], name, surname, birth)
                if len(m) > 1 or (not m and (not _valid_new(name, surname, birth, email) or birth > AS_OF[0])):
                    return no
                key, pid, new = (ci(name), ci(surname), birth), m[0] if m else None, (name, surname, birth, email)
            else:
                if isinstance(x, bool) or not re.fullmatch(r"-?[0-9]{1,19}", str(x)):
                    return no
                key = pid = int(x)
                p = self.person(pid)
                if p is None or p["id_user"] != r["id_user"]:
                    return no
                birth, new = p["birth_date"], None
            if key in keys or (pid, e) in self.tickets or age(birth, AS_OF[0]) < show["min_age"]:
                return no
            keys.add(key)
            people.append((pid, new))
        if people and self.sold.get(e, 0) + len(people) > show["max_seats"]:
            return no
        return True, "REGISTERED", self.book(r["id_user"], e, [pid or self.create(r["id_user"], *new) for pid, new in people])

    def swap(self, r):
        o, n, pid = self.shows.get(r["old_id_event"]), self.shows.get(r["new_id_event"]), r["id_participant"]
        if o and n and ci(o["title"]) != ci(n["title"]):
            return False, "TITLE_DIFFERS", None
        if o and n and o["ticket_price"] != n["ticket_price"]:
            return False, "PRICE_DIFFERS", None
        p = self.person(pid)
        if p is None or self.ticket_rules(pid, p["birth_date"], r["new_id_event"]):
            return False, "SWAP_REJECTED", None
        b = self.book(p["id_user"], r["new_id_event"], [pid])
        if (pid, r["old_id_event"]) in self.tickets:
            self.give_up(pid, r["old_id_event"])
        return True, "SWAPPED", b

    def unregister(self, r):
        pid, e = r["id_participant"], r["id_event"]
        if self.person(pid) is None or (pid, e) not in self.tickets:
            return False, "NOT_FOUND", None
        b = self.give_up(pid, e)
        if any((pid, show) in self.tickets for show in self.shows):
            return True, "PARTICIPANT_KEPT", b
        del self.people[pid]
        return True, "PARTICIPANT_REMOVED", b
