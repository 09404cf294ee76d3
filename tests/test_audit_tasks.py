"""Audits of large tables deal their keys over all tasks, however small the keys are when compressed."""

import datetime as dt

from pyspark.sql import functions as F

from boxoffice.operators import constraints
from boxoffice.sources import schemas as S
from boxoffice.sources.tables import State


def test_repeated_keys_are_looked_for_in_all_tasks(spark):
    tables = {t.name: spark.createDataFrame([], t.schema) for t in S.STATE_TABLES}
    known = dict(name="Ann", surname="Lee", birth_date=dt.date(1990, 1, 1), id_user=1)
    rows = [dict(known, id_participant=p) for p in range(1, 501) for _ in range(2)]
    names = S.BY_NAME["participant"].column_names
    tables["participant"] = spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], S.BY_NAME["participant"].schema)
    found = constraints.check_unique_keys(State(**tables)).where("table_name = 'participant'").withColumn("task", F.spark_partition_id()).collect()
    assert sorted(int(r.row_key) for r in found) == list(range(1, 501))
    assert len({r.task for r in found}) == int(spark.conf.get("spark.sql.shuffle.partitions"))
