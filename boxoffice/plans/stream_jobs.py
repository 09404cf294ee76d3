"""Streaming jobs bound to a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.plans import DEFAULT_AS_OF
from boxoffice.plans.log_jobs import CommitLog
from boxoffice.plans.outputs import Run
from boxoffice.sources import schemas as S
from boxoffice.sources.tables import load_state
from boxoffice.streaming.gate_admissions import run_gate_admissions


def stream_gate_admissions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Read the gate scan log as a stream and keep admissions per showing.

    With the ``out_dir`` of an earlier run, only scan files added since are read and
    counted on top; without one, a new folder is made and the whole log is read.
    """
    run = Run(spark, "stream_gate_admissions", out_dir)
    return run_gate_admissions(spark, load_state(spark, folder), f"{folder}/gate_scans.parquet", run.folder)


def stream_ticket_requests(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None,
                           files_per_trigger: int = 1000) -> DataFrame:
    """Apply ticket requests as their files arrive and return the outcomes of all requests so far.

    Each batch of new files is applied in request order on the state that the last one left, and
    its commit carries the stream's batch number: a batch that is delivered again after a stop is
    not applied twice. With the ``out_dir`` of an earlier run, only files added since are read.
    A request that arrives again is left out.
    """
    run = Run(spark, "stream_ticket_requests", out_dir)
    stored, log = load_state(spark, folder), CommitLog(spark, run.path("batches"))

    def apply(batch: DataFrame, number: int) -> None:
        new, last = batch.dropDuplicates(["request_id"]), log.last()
        # Only requests up to the last one applied can be repeats of earlier batches.
        if last and not new.where(F.col("request_id") <= last["last_request"]).isEmpty():
            new = new.join(log.outcomes().select("request_id"), "request_id", "left_anti")
        log.apply(stored, new, as_of, number)

    path = f"{folder}/ticket_requests.parquet"
    # A stream reads a lone file only through a pattern; this one matches just the given name.
    (spark.readStream.schema(S.LOGS["ticket_requests"][0]).option("maxFilesPerTrigger", files_per_trigger)
     .parquet(f"{path[:-1]}[{path[-1]}]").writeStream.foreachBatch(apply).option("checkpointLocation", run.path("progress"))
     .trigger(availableNow=True).start().awaitTermination())
    if log.last() is None:  # no file has arrived yet
        log.apply(stored, spark.createDataFrame([], S.LOGS["ticket_requests"][0]), as_of, -1)
    return log.outcomes()
