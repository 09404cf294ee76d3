from boxoffice.operators import ordering


def test_positions_are_numbered_for_any_request_ids_and_group_sizes(spark):
    rows = [(1, p) for p in range(100_003)] + [(2, 0), (9 * 10 ** 17, 5), (9 * 10 ** 17, 7)]
    df = spark.createDataFrame(rows, "request_id long, pos long").repartition(5)
    got = {(r[0], r[1]): r[2] for r in ordering.number_positions(df, "request_id", "pos", "n").collect()}
    assert [got[k] for k in rows] == list(range(1, len(rows) + 1))
