"""An alert for each claim as soon as its incurred losses reach a threshold, from a stream of bookings.

Bookings arrive in the order of ``booked_date`` and ``movement_id``; within a micro-batch they may come
in any order. A keyed state holds each claim's losses so far and whether it was reported, for a few
thousand groups of claims, so that Python is called once for a group and not for each claim. A batch's
alerts are written under its id, so a repeated batch replaces its own and a restart neither loses nor
repeats any. A task keeps a group's claims and its bookings in the batch in memory; the source's
options, such as ``maxFilesPerTrigger``, bound the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from policy_mart.schema import AGENCY_ID, MONEY, PROD_ABBR, STATE_ABBR
from policy_mart.streaming.batches import batch_path, read_batches, write_batch

THRESHOLD = 100_000
#: Claims are followed in so many groups: enough to spread over a cluster, and few against the claims.
GROUPS = 4096
#: The group of bookings without a claim, which count as one claim.
_UNNAMED = -1
CROSSING = "claim_id bigint, movement_id bigint, booked_day int, cents bigint"
OWNER = [AGENCY_ID, PROD_ABBR, STATE_ABBR]
ALERT = f"claim_id bigint, movement_id bigint, booked_date date, incurred decimal(19,2), {AGENCY_ID} bigint, {PROD_ABBR} string, {STATE_ABBR} string"


def _first_crossing(threshold_cents: int):
    """For each claim: the first booking after which its losses are at or above the threshold, once."""

    def follow(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known, known_losses, known_reported = (np.frombuffer(value, kind) for value, kind in zip(state.get if state.exists else (b"", b"", b""), (np.int64, np.int64, bool)))
        columns = [[part[name].to_numpy() for name in ("claim", "booked_day", "movement_id", "cents")] for part in parts]
        claim, day, movement, cents = (np.concatenate(values) for values in zip(*columns))
        order = np.lexsort((movement, day, claim))
        claim, day, movement, cents = (values[order] for values in (claim, day, movement, cents))

        claims = np.union1d(known, claim)
        losses, reported = np.zeros(len(claims), np.int64), np.zeros(len(claims), bool)
        old = np.searchsorted(claims, known)
        losses[old], reported[old] = known_losses, known_reported

        place, heads = np.searchsorted(claims, claim), np.flatnonzero(np.append(True, claim[1:] != claim[:-1]))
        counts = np.diff(np.append(heads, len(claim)))
        running = np.cumsum(cents)
        running += np.repeat(losses[place[heads]] - (running - cents)[heads], counts)
        above = np.flatnonzero((running >= threshold_cents) & ~reported[place])
        first = above[np.unique(claim[above], return_index=True)[1]]

        losses[place[heads]] = running[heads + counts - 1]
        reported[place[first]] = True
        state.update((claims.tobytes(), losses.tobytes(), reported.tobytes()))
        if len(first):
            named = pd.array(claim[first], "Int64") if key[0] != _UNNAMED else pd.array([None] * len(first), "Int64")
            yield pd.DataFrame({"claim_id": named, "movement_id": movement[first], "booked_day": day[first], "cents": running[first]})

    return follow


def start(movements: DataFrame, claims: DataFrame, root: str, checkpoint: str, threshold: int = THRESHOLD, available_now: bool = True) -> StreamingQuery:
    """Report claims of the stored table ``claims`` under ``root`` while the streaming DataFrame ``movements`` arrives."""
    amount = F.coalesce("PAID_AMT", F.lit(0)) + F.coalesce("RESERVE_CHG_AMT", F.lit(0))
    group = F.when(F.col("claim_id").isNull(), _UNNAMED).otherwise(F.pmod(F.xxhash64("claim_id"), F.lit(GROUPS))).cast("int").alias("group")
    bookings = movements.select(group, F.coalesce("claim_id", F.lit(0)).cast("bigint").alias("claim"), "movement_id", F.unix_date("booked_date").alias("booked_day"), (amount * 100).cast("bigint").alias("cents"))
    crossings = bookings.groupBy("group").applyInPandasWithState(
        _first_crossing(threshold * 100), CROSSING, "claims binary, cents binary, reported binary", "append", GroupStateTimeout.NoTimeout
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/crossings", batch_id)
        crossed = batch.sparkSession.read.parquet(batch_path(f"{root}/crossings", batch_id))
        # The few claims to report are known by now, and their stored size lets Spark send them to the claims.
        owners = claims.join(crossed.select("claim_id"), "claim_id", "left_semi").select("claim_id", *OWNER).dropDuplicates(["claim_id"])
        date, incurred = F.date_from_unix_date("booked_day").alias("booked_date"), (F.col("cents").cast("decimal(21,0)") / 100).cast(MONEY).alias("incurred")
        write_batch(crossed.join(owners, "claim_id", "left").select("claim_id", "movement_id", date, incurred, *OWNER), f"{root}/alerts", batch_id)

    writer = crossings.writeStream.outputMode("append").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts so far."""
    return read_batches(spark, f"{root}/alerts", spark.createDataFrame([], ALERT).schema).drop("batch")
