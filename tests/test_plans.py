"""Plan shape: filters reach the Parquet scan, no Cartesian products, pruned reads."""

from boxoffice.plans import report_jobs, rule_jobs
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_showing_filter_is_pushed_into_every_scan(spark):
    df = report_jobs.event_revenue_report(spark, data_dir("sf0.001"), id_event=5)
    text = plan_text(df)
    assert text.count("EqualTo(id_event,5)") >= 3, text
    assert "CartesianProduct" not in text


def test_one_sponsor_or_showing_is_read_by_its_key(spark):
    folder = data_dir("sf0.001")
    for job, key in ((report_jobs.event_sponsorships, "id_event"), (report_jobs.sponsor_portfolio, "id_sponsor")):
        every = job(spark, folder)
        value = every.first()[key]
        one = job(spark, folder, **{key: value})
        assert f"EqualTo({key},{value})" in plan_text(one)
        assert one.collect() == every.where(every[key] == value).collect()


def test_single_tickets_and_codes_can_be_asked_for(spark):
    folder = data_dir("sf0.001")
    ticket = report_jobs.user_tickets(spark, folder).first()
    pairs = spark.createDataFrame([(ticket.id_event, ticket.id_participant), (-1, -1)], "id_event long, id_participant long")
    assert [r.ticket_code for r in report_jobs.single_ticket(spark, folder, pairs).collect()] == [ticket.ticket_code]
    scans = spark.createDataFrame([(1, ticket.ticket_code.lower()), (2, "junk")], "scan_id long, code string")
    assert [(r.scan_id, r.ticket_code) for r in report_jobs.validate_ticket_codes(spark, folder, scans).collect()] == [(1, ticket.ticket_code)]


def test_scans_read_only_needed_columns(spark):
    df = report_jobs.occupancy_rates(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "description" not in text and "purchase_price" not in text, text


def test_seat_check_has_no_unpartitioned_window(spark):
    text = plan_text(rule_jobs.check_seat_capacity(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in text
    assert "SinglePartition" not in text, text
