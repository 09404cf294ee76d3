"""Every job that has a plain SQL statement of its result agrees with it (DuckDB).

Run on the table set with nulls, repeats and repeated keys, and on sf0.01.
"""

import pytest

from boxoffice.plans import (audit_jobs, batch_jobs, group_jobs, load_jobs, privacy_jobs, result_sql,
                             report_jobs, rule_jobs, stream_jobs)
from tests.conftest import data_dir
from tests.sql_compare import compare, duck

MODULES = (report_jobs, audit_jobs, rule_jobs, group_jobs, load_jobs, batch_jobs, privacy_jobs, stream_jobs)
JOB_NAMES = {"fill_defaults": "fill_showing_defaults"}


def job(name):
    attr = JOB_NAMES.get(name, name)
    for m in MODULES:
        if hasattr(m, attr):
            return getattr(m, attr)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", result_sql.names())
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    msg = compare(job(name)(spark, folder), duck(folder), result_sql.text(name))
    assert msg is None, msg
