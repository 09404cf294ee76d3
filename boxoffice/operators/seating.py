"""Which requests find too few free seats, when each changes the seats of a showing in turn.

An *action* wants ``need`` free seats. If they are there it takes ``take`` of them, otherwise
none; then it gives back ``give`` seats. A refused group thus leaves room for a later smaller
one, which no running sum can express.

A popular showing is not worked through in one task. Its actions are cut into blocks, and each
block is first turned into a table from the free seats before it to those behind it. Following
these tables from block to block gives the free seats at which every block starts, and the
blocks are then decided on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from boxoffice.operators import ordering
from boxoffice.session import materialize, together

BLOCK = 2048  # actions decided in one piece


def seats_behind(free: np.ndarray, actions: pd.DataFrame) -> np.ndarray:
    """Free seats after some actions in order, for each number of free seats before them."""
    free = free.copy()
    for need, take, give in zip(actions["need"], actions["take"], actions["give"]):
        free += give - take * (free >= need)
    return free


def _table(actions: pd.DataFrame) -> pd.DataFrame:
    """The free seats behind a block, for all starts where it matters how many there are.

    With more, every action gets its seats; with fewer, none does. No start is above ``most``.
    """
    actions = actions.sort_values("place")
    low = -int(actions["give"].sum())
    high = min(int(actions["take"].sum() + actions["need"].max()), int(actions["most"].iloc[0]))
    starts = np.arange(low, max(low, high) + 1)
    return pd.DataFrame({"id_event": actions["id_event"].iloc[:1], "block": actions["block"].iloc[:1], "free": actions["free"].iloc[:1],
                         "low": low, "behind": [seats_behind(starts, actions)], "change": int(actions["give"].sum() - actions["take"].sum())})


def _starts(blocks: pd.DataFrame) -> pd.DataFrame:
    blocks = blocks.sort_values("block")
    free, starts = int(blocks["free"].iloc[0]), []
    for low, behind, change in zip(blocks["low"], blocks["behind"], blocks["change"]):
        starts.append(free)
        if free < low:
            free -= low
        elif free - low < len(behind):
            free = int(behind[free - low])
        else:
            free += change
    return pd.DataFrame({"id_event": blocks["id_event"], "block": blocks["block"], "start": starts})


def _decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide sorted blocks of actions; from one action to the next, only the free seats are kept."""
    free = 0
    for batch in batches:
        *given, begins, start = batch.columns
        refused, left = [], []
        for first, seats, need, take, give in zip(*(c.to_numpy(zero_copy_only=False).tolist() for c in (
                begins, start, batch["need"], batch["take"], batch["give"]))):
            if first:
                free = seats
            refused.append(0 < need and free < need)
            free += give - (0 if refused[-1] else take)
            left.append(free)
        yield pa.RecordBatch.from_arrays([*given, pa.array(refused, pa.bool_()), pa.array(left, pa.int64())],
                                         names=[*batch.schema.names[:-2], "refused", "seats_left"])


def decide_seats(actions: DataFrame, free_seats: DataFrame) -> DataFrame:
    """Add ``refused`` and ``seats_left`` to every action, in order of ``request_id`` and ``give`` per showing.

    ``actions`` has ``id_event``, ``request_id``, ``need``, ``take`` (at most ``need``) and ``give``;
    ``free_seats`` has ``id_event`` and ``free`` (negative where oversold). Actions of showings
    without a row there are left out. An action that needs no seat is never refused.
    """
    known = actions.join(free_seats.select("id_event", "free"), "id_event")
    placed = ordering.number_rows(known, ["id_event"], ["request_id", "give"], "place", "places")
    placed = materialize(placed.withColumn("block", F.floor((F.col("place") - 1) / BLOCK)))
    long = placed.where(F.col("places") > BLOCK)
    most = long.groupBy("id_event").agg((F.greatest(F.first("free"), F.lit(0)) + F.sum("give")).alias("most"))
    tables = long.join(most, "id_event").groupBy("id_event", "block").applyInPandas(
        _table, "id_event long, block long, free long, low long, behind array<long>, change long")
    starts = tables.groupBy("id_event").applyInPandas(_starts, "id_event long, block long, start long")
    begun = (together(placed.join(starts, ["id_event", "block"], "left"), "id_event", "block").sortWithinPartitions("id_event", "place")
             .select(*actions.columns, (F.col("place") == F.col("block") * BLOCK + 1).alias("begins"), F.coalesce("start", "free").alias("start")))
    decided = StructType([*placed.select(*actions.columns).schema.fields, StructField("refused", BooleanType()), StructField("seats_left", LongType())])
    return begun.mapInArrow(_decide, decided)
