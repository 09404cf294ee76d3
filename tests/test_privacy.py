"""Forgetting inactive accounts leaves no personal data and changes no sales figure."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boxoffice.operators import privacy, reports
from boxoffice.plans.audit_jobs import audit_state
from boxoffice.session import materialize
from boxoffice.sources import schemas as S
from boxoffice.sources.tables import load_state
from tests.conftest import data_dir

AS_OF = dt.date(2026, 6, 1)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def with_unused_accounts(spark, state):
    """The state with two accounts that never bought anything; both are made up for the test."""
    def more(name, values):
        return state.table(name).unionByName(spark.createDataFrame(values, S.BY_NAME[name].schema))

    long_ago = dt.datetime(2020, 1, 1)
    return state.with_tables(
        user_account=more("user_account", [(9_000_001, "old@example.com", "00ff", long_ago), (9_000_002, "none@example.com", "00ff", None)]),
        participant=more("participant", [(i, "Ada", "Old", dt.date(1990, 5, 5), "old@example.com", 9_000_001) for i in (9_000_001, 9_000_002)]))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_people_are_forgotten_and_figures_stay(spark, scale):
    before = with_unused_accounts(spark, load_state(spark, data_dir(scale)))
    gone = materialize(privacy.inactive_accounts(before, dt.date(2026, 1, 1)))
    after = privacy.without_forgotten(before, gone)
    after = after.with_tables(user_account=materialize(after.user_account), participant=materialize(after.participant))
    assert {tuple(r) for r in gone.where("action = 'ERASED'").collect()} >= {(9_000_001, "ERASED", 2, 0), (9_000_002, "ERASED", 0, 0)}
    assert gone.where("action = 'ANONYMISED'").count() > 0
    assert rows(reports.event_revenue_report(after)) == rows(reports.event_revenue_report(before))
    assert reports.event_guest_list(after, AS_OF).count() == reports.event_guest_list(before, AS_OF).count()

    for table, key, private in [("user_account", "id_user", ["login_email", "password_hash"]),
                                ("participant", "id_participant", ["name", "surname", "contact_email"])]:
        old, new = before.table(table), after.table(table)
        assert rows(old.join(gone, "id_user", "left_anti")) == rows(new.join(gone, "id_user", "left_anti"))
        both = new.join(gone, "id_user", "left_semi").alias("n").join(old.alias("o"), key)
        assert both.where(" or ".join(f"n.{c} = o.{c}" for c in private)).count() == 0
    totals = gone.agg(F.sum("people_erased"), F.sum("people_anonymised"), F.count_if(F.col("action") == "ERASED")).first()
    assert totals[0] == before.participant.count() - after.participant.count()
    assert totals[1] == after.participant.join(gone, "id_user", "left_semi").count()
    assert totals[2] == before.user_account.count() - after.user_account.count()
    assert audit_state(after, AS_OF).exceptAll(audit_state(before, AS_OF)).count() == 0
