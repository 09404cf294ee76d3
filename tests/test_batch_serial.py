"""Batch operators against the one-at-a-time model on the small table sets."""

import datetime as dt

import pytest

from boxoffice.plans import batch_jobs
from tests import serial_model as M
from tests.conftest import data_dir

AS_OF = dt.date(2026, 6, 1)

CASES = {
    "register_existing": (batch_jobs.register_existing, lambda f: M.register_existing(f, AS_OF)),
    "register_new": (batch_jobs.register_new, lambda f: M.register_new(f, AS_OF)),
    "register_existing_group_json": (batch_jobs.register_existing_group_json,
                                     lambda f: M.register_existing_group_json(f, AS_OF)),
    "register_group_json": (batch_jobs.register_group_json,
                            lambda f: M.register_group_json(f, AS_OF)),
    "unregister": (batch_jobs.unregister, M.unregister),
    "cancel_sponsorships": (batch_jobs.cancel_sponsorships, lambda f: M.contracts(f, "cancel", AS_OF)),
    "add_sponsorships": (batch_jobs.add_sponsorships, lambda f: M.contracts(f, "add", AS_OF)),
    "update_sponsorships": (batch_jobs.update_sponsorships, lambda f: M.contracts(f, "update", AS_OF)),
    "rotate_credentials": (batch_jobs.rotate_credentials, M.rotate_credentials),
    "swap_event_date": (batch_jobs.swap_event_date, lambda f: M.swap_event_date(f, AS_OF)),
}


def spark_outcomes(df):
    return {r.request_id: (r.accepted, r.status, r.id_booking) for r in df.collect()}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_serial_model(spark, name, scale):
    job, model = CASES[name]
    folder = data_dir(scale)
    got = spark_outcomes(job(spark, folder))
    want = model(folder)
    diff = {k: (got.get(k), want.get(k)) for k in set(got) | set(want) if got.get(k) != want.get(k)}
    assert not diff, f"{len(diff)} differ, e.g. {sorted(diff.items())[:5]}"
    statuses = {v[1] for v in want.values()}
    assert len(statuses) >= 2, statuses
