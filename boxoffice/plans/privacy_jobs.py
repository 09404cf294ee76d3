"""Jobs that remove personal data from the stored state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from boxoffice.operators import privacy
from boxoffice.plans.outputs import Run
from boxoffice.sources.tables import load_state

INACTIVE_SINCE = dt.date(2026, 1, 1)


def forget_inactive_accounts(spark: SparkSession, folder: str, cutoff=INACTIVE_SINCE, out_dir: str | None = None) -> DataFrame:
    """Forget accounts without activity since ``cutoff``; returns one row for each of them.

    ``out_dir`` (by default a new folder) gets the accounts and people that are left. Bookings and
    tickets do not change, nor does any sales figure. Request logs still name people; delete
    those that were applied.
    """
    state = load_state(spark, folder)
    run = Run(spark, "forget_inactive_accounts", out_dir)
    accounts = run.write("forgotten", privacy.inactive_accounts(state, cutoff))
    after = privacy.without_forgotten(state, accounts)
    run.write_state_table("user_account", after.user_account)
    run.write_state_table("participant", after.participant)
    return accounts
