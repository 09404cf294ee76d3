"""Fixed schemas of the eight state tables and the four request logs.

Besides the Spark ``StructType`` each table carries the column rules of the
operational store it is exported from: which columns may be NULL, the declared
length of text columns, which columns are unsigned integers, money or times of
day, the primary key and the unique keys. The audits and the typed loader are
driven by this metadata, so a rule is stated once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
TEXT = T.StringType()
DATE = T.DateType()
MONEY = T.DecimalType(10, 2)
STAMP = T.TimestampNTZType()

# Unsigned 32-bit integer columns hold 0 .. 4294967295.
UINT_MAX = 4294967295
# decimal(10,2) holds magnitudes below 10^8.
MONEY_LIMIT = 100000000


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = True
    max_len: int | None = None
    is_time: bool = False


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...]
    # detail name -> (columns, text columns compared ignoring case and accents)
    unique_keys: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)


VENUE = Table(
    "venue",
    (
        Column("id_location", LONG),
        Column("name", TEXT, max_len=100),
        Column("capacity", LONG),
        Column("address", TEXT, max_len=150),
        Column("city", TEXT, max_len=50),
    ),
    ("id_location",),
    {"name": ("name",)},
)

SPONSOR = Table(
    "sponsor",
    (
        Column("id_sponsor", LONG),
        Column("sponsor_name", TEXT, max_len=100),
        Column("contact", TEXT, max_len=100),
    ),
    ("id_sponsor",),
    {"sponsor_name": ("sponsor_name",)},
)

SHOWING = Table(
    "showing",
    (
        Column("id_event", LONG),
        Column("title", TEXT, max_len=150),
        Column("event_date", DATE),
        Column("event_start_time", TEXT, is_time=True),
        Column("event_end_time", TEXT, is_time=True),
        Column("description", TEXT),
        Column("max_seats", LONG),
        Column("ticket_price", MONEY),
        Column("min_age", LONG),
        Column("id_location", LONG),
    ),
    ("id_event",),
    {
        "location_date_start": ("id_location", "event_date", "event_start_time"),
        "title_date_start_location": ("title", "event_date", "event_start_time", "id_location"),
    },
)

USER_ACCOUNT = Table(
    "user_account",
    (
        Column("id_user", LONG),
        Column("login_email", TEXT, max_len=100),
        Column("password_hash", TEXT, max_len=255),
        Column("registration_date", STAMP, required=False),
    ),
    ("id_user",),
    {"login_email": ("login_email",)},
)

PARTICIPANT = Table(
    "participant",
    (
        Column("id_participant", LONG),
        Column("name", TEXT, max_len=50),
        Column("surname", TEXT, max_len=50),
        Column("birth_date", DATE),
        Column("contact_email", TEXT, max_len=100),
        Column("id_user", LONG),
    ),
    ("id_participant",),
)

BOOKING = Table(
    "booking",
    (
        Column("id_booking", LONG),
        Column("booking_date", STAMP, required=False),
        Column("total_amount", MONEY),
        Column("id_user", LONG),
    ),
    ("id_booking",),
)

REGISTRATION = Table(
    "registration",
    (
        Column("id_participant", LONG),
        Column("id_event", LONG),
        Column("id_booking", LONG),
        Column("registration_date", STAMP),
        Column("purchase_price", MONEY),
    ),
    ("id_participant", "id_event"),
)

SPONSORSHIP = Table(
    "sponsorship",
    (
        Column("id_sponsor", LONG),
        Column("id_event", LONG),
        Column("contract_value", MONEY),
        Column("contract_start_date", DATE),
        Column("contract_end_date", DATE),
        Column("sponsor_level", TEXT, required=False, max_len=50),
    ),
    ("id_sponsor", "id_event"),
)

STATE_TABLES: tuple[Table, ...] = (
    VENUE, SPONSOR, SHOWING, USER_ACCOUNT, PARTICIPANT, BOOKING, REGISTRATION, SPONSORSHIP,
)
BY_NAME = {t.name: t for t in STATE_TABLES}

# Text columns whose equality ignores case and accents in unique keys.
CI_TEXT_KEYS = {"name", "sponsor_name", "login_email", "title"}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("showing", "id_location", "venue", "id_location"),
    ("participant", "id_user", "user_account", "id_user"),
    ("booking", "id_user", "user_account", "id_user"),
    ("registration", "id_participant", "participant", "id_participant"),
    ("registration", "id_event", "showing", "id_event"),
    ("registration", "id_booking", "booking", "id_booking"),
    ("sponsorship", "id_sponsor", "sponsor", "id_sponsor"),
    ("sponsorship", "id_event", "showing", "id_event"),
)
# Participants cascade with their account; every other reference restricts deletes.
CASCADING_KEYS = {("participant", "id_user")}

TICKET_REQUESTS = T.StructType([
    T.StructField("request_id", LONG), T.StructField("requested_at", STAMP),
    T.StructField("kind", TEXT), T.StructField("id_event", LONG),
    T.StructField("id_user", LONG), T.StructField("id_participant", LONG),
    T.StructField("name", TEXT), T.StructField("surname", TEXT),
    T.StructField("birth_date", TEXT), T.StructField("contact_email", TEXT),
    T.StructField("payload", TEXT), T.StructField("old_id_event", LONG),
    T.StructField("new_id_event", LONG),
])
CONTRACT_REQUESTS = T.StructType([
    T.StructField("request_id", LONG), T.StructField("requested_at", STAMP),
    T.StructField("kind", TEXT), T.StructField("id_sponsor", LONG),
    T.StructField("id_event", LONG), T.StructField("contract_value", MONEY),
    T.StructField("contract_start_date", DATE), T.StructField("contract_end_date", DATE),
    T.StructField("sponsor_level", TEXT),
])
CREDENTIAL_CHANGES = T.StructType([
    T.StructField("request_id", LONG), T.StructField("requested_at", STAMP),
    T.StructField("id_user", LONG), T.StructField("old_hash", TEXT),
    T.StructField("new_hash", TEXT),
])
GATE_SCANS = T.StructType([
    T.StructField("scan_id", LONG), T.StructField("scanned_at", STAMP),
    T.StructField("gate", TEXT), T.StructField("code", TEXT),
])
LOGS = {
    "ticket_requests": (TICKET_REQUESTS, "request_id", "requested_at"),
    "contract_requests": (CONTRACT_REQUESTS, "request_id", "requested_at"),
    "credential_changes": (CREDENTIAL_CHANGES, "request_id", "requested_at"),
    "gate_scans": (GATE_SCANS, "scan_id", "scanned_at"),
}

# One outcome row per applied request.
OUTCOME_SCHEMA = "request_id bigint, accepted boolean, status string, id_booking bigint"
