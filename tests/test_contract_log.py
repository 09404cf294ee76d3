"""The mixed contract log against the one-at-a-time model, and on requests made up for the test."""

import datetime as dt

import pytest

from boxoffice.plans import batch_jobs
from boxoffice.plans.outputs import Run
from boxoffice.sources import schemas as S
from boxoffice.sources.tables import table_path
from tests import serial_model as M
from tests.conftest import data_dir

AS_OF = dt.date(2026, 6, 1)
TERMS = ("contract_value", "contract_start_date", "contract_end_date", "sponsor_level")


def check(spark, folder):
    run = Run(spark, "contract_log_test")
    got = {r.request_id: (r.accepted, r.status, None) for r in batch_jobs.apply_contract_log(spark, folder, AS_OF, run).collect()}
    want, stored = M.contract_log(folder, AS_OF)
    assert got == want
    left = {(r.id_sponsor, r.id_event, *(r[c] for c in TERMS)) for r in spark.read.parquet(run.path("sponsorship.parquet")).collect()}
    assert left == {(*key, *(M._date(c[t]) for t in TERMS)) for key, c in stored.items()}
    return got


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
def test_mixed_kinds_match_the_serial_model(spark, scale):
    assert len({status for _, status, _ in check(spark, data_dir(scale)).values()}) >= 5


def test_each_request_sees_the_contracts_left_by_earlier_ones(spark, tmp_path):
    folder = str(tmp_path)
    for name in S.BY_NAME:
        spark.read.parquet(table_path(data_dir("sf0.001"), name)).write.parquet(table_path(folder, name))
    contracts = spark.read.parquet(table_path(folder, "sponsorship"))
    show = spark.read.parquet(table_path(folder, "showing")).where("event_date < '2026-05-20'").first()
    sponsor = (spark.read.parquet(table_path(folder, "sponsor")).select("id_sponsor")
               .join(contracts.where(f"id_event = {show.id_event}"), "id_sponsor", "left_anti").first().id_sponsor)
    kinds = ["update", "add", "update", "add", "cancel", "cancel", "add", "update", "cancel"]
    terms = dict(contract_value=show.ticket_price, contract_start_date=dt.date(2026, 1, 1), contract_end_date=dt.date(2026, 7, 1))
    rows = [dict(request_id=3 * 10 ** i, kind=k, requested_at=dt.datetime(2026, 5, 1), id_sponsor=sponsor,
                 id_event=show.id_event, **(terms if k != "cancel" else {})) for i, k in enumerate(kinds)]
    schema = S.LOGS["contract_requests"][0]
    spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(
        table_path(folder, "contract_requests"))
    got = check(spark, folder)
    assert [got[r][1] for r in sorted(got)] == ["NOT_FOUND", "ADDED", "UPDATED", "ALREADY_EXISTS", "CANCELLED", "CANCELLED",
                                                "ALREADY_EXISTS", "UPDATED", "CANCELLED"]
