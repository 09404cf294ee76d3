"""Jobs that apply whole request logs, batch by batch, and close a period."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.functions.columns import row_key
from boxoffice.operators import reports as R
from boxoffice.operators.request_log import apply_requests, new_state
from boxoffice.plans import DEFAULT_AS_OF, batch_jobs
from boxoffice.plans.batch_jobs import high_water
from boxoffice.plans.outputs import Run
from boxoffice.session import materialize, new_output_dir
from boxoffice.sources import schemas as S
from boxoffice.sources.loading import union_all
from boxoffice.sources.tables import State, load_state, read_log, table_path

# Every batch writes the changed tables anew, so batches are few and large.
BATCH_REQUESTS = 20_000_000
COMMITS = "batch bigint, folder string, last_request bigint, known_people bigint, last_booking bigint, last_person bigint"
CHANGED = ("participant", "booking", "registration")


@dataclass
class CommitLog:
    """Applied batches of a request log below one folder, so that a stopped run goes on after the last one.

    A batch writes its tables to a new folder and then adds one row to ``commits``. Only then
    does it count: what a stopped batch has written is never read.
    """

    spark: SparkSession
    folder: str

    def rows(self) -> DataFrame:
        """All commits (none before the first batch)."""
        reader = self.spark.read.schema(COMMITS).option("ignoreMissingFiles", True)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/commits")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)
        return reader.parquet(f"{self.folder}/commits") if found else self.spark.createDataFrame([], COMMITS)

    def last(self):
        return self.rows().orderBy(F.desc("batch")).first()

    def state(self, stored: State) -> State:
        """The stored state with the tables of the last batch."""
        commit = self.last()
        if commit is None:
            return stored
        return stored.with_tables(**{name: self.spark.read.schema(S.BY_NAME[name].schema).parquet(table_path(commit["folder"], name))
                                     for name in CHANGED})

    def outcomes(self) -> DataFrame:
        folders = [r["folder"] for r in self.rows().select("folder").collect()]
        return self.spark.read.parquet(*[f"{f}/outcomes" for f in folders])

    def apply(self, stored: State, requests: DataFrame, as_of, batch: int | None = None) -> None:
        """Apply requests as the next batch on top of the last one, or as a batch with a fixed number, at most once."""
        last = self.last()
        number = batch if batch is not None else last["batch"] + 1 if last else 0
        if last and number <= last["batch"]:
            return
        state = self.state(stored)
        bounds = last or {"known_people": high_water(stored.participant, "id_participant"), "last_booking": high_water(stored.booking, "id_booking"),
                          "last_person": high_water(stored.participant, "id_participant")}
        requests = materialize(requests)
        happened = apply_requests(state, requests, as_of, bounds["known_people"])
        new, outcomes = new_state(state, requests, happened, bounds["last_booking"], bounds["last_person"])
        run = Run(self.spark, "", f"{self.folder}/{new_output_dir(self.spark, 'batch').rsplit('/', 1)[1]}")
        run.write("outcomes", outcomes)
        for name in CHANGED:
            run.write_state_table(name, new.table(name))
        made = happened.where("what = 'added'").count()
        booked = run.read("outcomes").where("accepted and kind != 'unregister'").count()
        latest = run.read("outcomes").agg(F.max("request_id")).first()[0]
        latest = max(x for x in (latest, last and last["last_request"], -1) if x is not None)
        self.spark.createDataFrame([(number, run.folder, latest, bounds["known_people"], bounds["last_booking"] + booked, bounds["last_person"] + made)],
                                   COMMITS).coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")


def apply_request_log(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None,
                      batch_requests: int = BATCH_REQUESTS) -> DataFrame:
    """Apply the whole ticket request log, all kinds in request order, and return one outcome per request.

    The state is committed after every ``batch_requests`` requests or so. With the ``out_dir`` of
    a stopped run, work goes on after its last batch; the size of batches does not change any outcome.
    """
    log = CommitLog(spark, out_dir or new_output_dir(spark, "apply_request_log"))
    # Repeated deliveries count for the size of a batch, so that counting needs no shuffle; they are dropped below.
    stored, requests = load_state(spark, folder), read_log(spark, folder, "ticket_requests")
    while True:
        last = log.last()
        left = requests.where(F.col("request_id") > last["last_request"]) if last else requests
        n = left.count()
        if last and not n:
            return log.outcomes()
        if n > batch_requests:
            end = left.agg(F.percentile_approx("request_id", batch_requests / n)).first()[0]
            left = left.where(F.col("request_id") <= end)
        log.apply(stored, left.dropDuplicates(["request_id"]), as_of)


def _close(spark: SparkSession, folder: str, as_of, out_dir: str | None) -> tuple[State, State]:
    """Apply all logs of a folder and write all eight tables; returns the stored and the new state."""
    run = Run(spark, "close_period", out_dir)
    stored = load_state(spark, folder)
    batch_jobs.apply_contract_log(spark, folder, as_of, run)
    batch_jobs.rotate_credentials(spark, folder, run)
    run.write("ticket_outcomes", apply_request_log(spark, folder, as_of, run.path("batches")))
    after = CommitLog(spark, run.path("batches")).state(stored)
    for table in S.STATE_TABLES:
        if table.name not in ("sponsorship", "user_account"):  # written with their logs
            run.write_state_table(table.name, after.table(table.name))
    return stored, load_state(spark, run.folder)


def close_period(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Apply the ticket, contract and password logs, write the next period's state, and report what changed.

    ``out_dir`` (by default a new folder) gets the eight tables, named as in ``folder``, and the
    outcomes of the three logs. With the logs of the next period added, it can be closed in turn.
    """
    stored, new = _close(spark, folder, as_of, out_dir)
    before = R.event_revenue_report(stored).select("id_event", F.col("tickets_sold").alias("_tickets"), F.col("total_revenue").alias("_revenue"))
    return R.event_revenue_report(new).join(before, "id_event").select(
        "id_event", "tickets_sold", (F.col("tickets_sold") - F.col("_tickets")).alias("tickets_change"), "revenue_tickets",
        "revenue_sponsorship", "total_revenue", (F.col("total_revenue") - F.col("_revenue")).cast("decimal(18,2)").alias("revenue_change"))


def table_changes(table: S.Table, before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of a table that are new, gone or different: ``key``, ``change``, ``changed_columns`` and the new ``row``."""
    keys, values = table.primary_key, [c for c in table.column_names if c not in table.primary_key]
    old, new = (rows.select(*keys, F.struct(*values).alias(name)) for rows, name in ((before, "old"), (after, "new")))
    # Few keys repeat within a state, so rows are dealt by key at once: sums made before that would only sort them once more.
    both = (old.unionByName(new, allowMissingColumns=True).repartition(*keys).groupBy(*keys)
            .agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("old", "new")]))
    row = F.struct(*[(F.col(c) if c in keys else F.col(f"new.{c}")).alias(c) for c in table.column_names])
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(values)]
    change = F.when(F.col("old").isNull(), "INSERT").when(F.col("new").isNull(), "DELETE").otherwise("UPDATE")
    columns = F.when(change == "UPDATE", F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    return (both.select(F.struct(*keys).alias("key"), F.when(F.col("new").isNotNull(), row).alias("row"), change.alias("change"),
                        columns.alias("changed_columns"))
            .where((F.col("change") != "UPDATE") | (F.size("changed_columns") > 0)))


def publish_changes(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Close a period and publish what changed, row by row.

    Below ``out_dir`` (by default a new folder), ``changes/<table>/upserts`` gets new and updated rows
    with all columns and ``changes/<table>/deletes`` the keys of deleted ones.
    """
    run = Run(spark, "publish_changes", out_dir)
    stored, new = _close(spark, folder, as_of, run.path("state"))
    summaries = []
    for table in S.STATE_TABLES:
        if table.name in ("venue", "sponsor", "showing"):  # no log changes these
            continue
        changes = run.write(f"changes/{table.name}/all", table_changes(table, stored.table(table.name), new.table(table.name)))
        run.write(f"changes/{table.name}/upserts", changes.where("change != 'DELETE'").select("row.*"))
        run.write(f"changes/{table.name}/deletes", changes.where("change = 'DELETE'").select("key.*"))
        summaries.append(changes.select(F.lit(table.name).alias("table_name"), row_key(*[f"key.{c}" for c in table.primary_key]).alias("row_key"),
                                        "change", "changed_columns"))
    return union_all(summaries)
