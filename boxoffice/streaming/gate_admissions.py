"""Running admissions per showing from the stream of gate scans.

The stream is de-duplicated by scan id, joined to the issued ticket codes (a
stream-static join on the upper-cased code) and aggregated per ticket with a
stateful streaming aggregation. Each micro-batch writes its changed per-ticket
rows and the running totals per showing (the latest row per ticket, summed) to
folders named by the batch id, so a replayed batch overwrites its own folders and
a restart from the checkpoint never counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice.operators.reports import ticket_codes
from boxoffice.session import materialize
from boxoffice.sources import schemas as S
from boxoffice.sources.tables import State


TOTALS = ("id_event bigint, admitted bigint, rescans bigint, first_scan_at timestamp_ntz, "
          "last_scan_at timestamp_ntz, batch_id bigint")


def per_ticket_stream(spark: SparkSession, scans_path: str, codes: DataFrame,
                      files_per_trigger: int) -> DataFrame:
    """Per-ticket scan counts and times over the scan log, one file or a folder of files."""
    # A stream reads a lone file only through a pattern; this one matches just the given name.
    pattern = f"{scans_path[:-1]}[{scans_path[-1]}]"
    scans = (spark.readStream.schema(S.GATE_SCANS)
             .option("maxFilesPerTrigger", files_per_trigger)
             .parquet(pattern)
             .dropDuplicates(["scan_id"]))
    valid = scans.withColumn("ticket_code", F.upper("code")).join(codes, "ticket_code")
    return (valid.groupBy("id_event", "id_participant")
            .agg(F.count(F.lit(1)).alias("scans"), F.min("scanned_at").alias("first_at"),
                 F.max("scanned_at").alias("last_at")))


def totals_from_tickets(per_ticket: DataFrame) -> DataFrame:
    """Latest state of every ticket, summed per showing."""
    latest = (per_ticket.withColumn("_last", F.max("batch_id").over(
        Window.partitionBy("id_event", "id_participant")))
        .filter(F.col("batch_id") == F.col("_last")))
    return (latest.groupBy("id_event")
            .agg(F.count(F.lit(1)).alias("admitted"),
                 (F.sum("scans") - F.count(F.lit(1))).alias("rescans"),
                 F.min("first_at").alias("first_scan_at"), F.max("last_at").alias("last_scan_at"))
            .select("id_event", F.col("admitted").cast("bigint"), F.col("rescans").cast("bigint"),
                    "first_scan_at", "last_scan_at"))


def run_gate_admissions(spark: SparkSession, state: State, scans_path: str, out_dir: str,
                        files_per_trigger: int = 1000) -> DataFrame:
    """Process every scan that is new since the last run into ``out_dir``; returns the totals.

    ``out_dir`` also holds the stream's checkpoint. ``totals`` in it has the running
    totals as of each batch; the highest ``batch_id`` is the current one.
    """
    codes = materialize(ticket_codes(state).select("id_event", "id_participant", "ticket_code"))
    tickets_dir, totals_dir = f"{out_dir}/per_ticket", f"{out_dir}/totals"

    def commit(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{tickets_dir}/batch_id={batch_id}")
        (totals_from_tickets(batch.sparkSession.read.parquet(tickets_dir))
         .write.mode("overwrite").parquet(f"{totals_dir}/batch_id={batch_id}"))

    # A log without files commits no batch; its totals are an empty table.
    spark.createDataFrame([], TOTALS).write.mode("append").partitionBy("batch_id").parquet(totals_dir)
    query = (per_ticket_stream(spark, scans_path, codes, files_per_trigger).writeStream
             .outputMode("update")
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .foreachBatch(commit)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    totals = spark.read.schema(TOTALS).parquet(totals_dir)
    current = totals.agg(F.max("batch_id").alias("batch_id"))
    return totals.join(F.broadcast(current), "batch_id").drop("batch_id")  # one row
