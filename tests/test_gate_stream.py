"""Gate admissions from a scan log that grows between two runs."""

from pyspark.sql import functions as F

from boxoffice.operators.reports import ticket_codes
from boxoffice.sources.tables import load_state, requests_of
from boxoffice.streaming.gate_admissions import run_gate_admissions
from tests.conftest import data_dir


def _expected(state, scans):
    """Admissions in one batch, from the distinct scans."""
    valid = (scans.dropDuplicates(["scan_id"]).withColumn("ticket_code", F.upper("code"))
             .join(ticket_codes(state), "ticket_code"))
    people = F.countDistinct("id_participant")
    return {tuple(r) for r in valid.groupBy("id_event").agg(
        people, F.count("*") - people, F.min("scanned_at"), F.max("scanned_at")).collect()}


def test_later_runs_count_only_new_files(spark, tmp_path):
    folder = data_dir("sf0.001")
    state, scans = load_state(spark, folder), requests_of(spark, folder, "gate_scans")
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    first = F.col("scan_id") % 3 != 0
    scans.where(first).repartition(3).write.parquet(log)
    got = run_gate_admissions(spark, state, log, out, files_per_trigger=2)
    assert {tuple(r) for r in got.collect()} == _expected(state, scans.where(first))

    # Repeats of earlier scans arrive with the new ones.
    scans.where(~first | (F.col("scan_id") % 5 == 0)).repartition(2).write.mode("append").parquet(log)
    for _ in range(2):  # the second time without new files
        got = run_gate_admissions(spark, state, log, out)
        assert {tuple(r) for r in got.collect()} == _expected(state, scans)


def test_empty_log_has_no_totals(spark, tmp_path):
    state = load_state(spark, data_dir("sf0.001"))
    (tmp_path / "log").mkdir()
    assert run_gate_admissions(spark, state, str(tmp_path / "log"), str(tmp_path / "out")).count() == 0
