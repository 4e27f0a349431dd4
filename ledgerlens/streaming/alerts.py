"""Alerts on bursts of transfers and of failed logins, written while they happen."""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from ledgerlens.functions.time import text_epoch
from ledgerlens.operators.timeline import DAY, GROUP, sessions
from ledgerlens.streaming.jobs import stream_home, table_stream

NOTICE = "user_id string, kind string, at long, events long"
EVENT = ["user_id", "kind", "event_id", "at"]
# The senders of a day are kept in so many parts.
PARTS = 64
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def events_within(seconds: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """For each of ``ends``, how many of the sorted ``seconds`` lie in the ``window`` up to it."""
    return np.searchsorted(seconds, ends, "right") - np.searchsorted(seconds, ends - window, "left")


class BurstCounter(StatefulProcessor):
    """Keeps the events of many senders' day together, and gives notice of each second that ends
    a burst, again whenever late events make the burst larger.

    The day's state also has the events of the ``window`` before it.  An event with an id
    counts once.
    """

    def __init__(self, least: int, window: int):
        self.least, self.window = least, window

    def init(self, handle) -> None:
        self.seen = handle.getValueState("seen", "events binary")

    def handleInputRows(self, key, rows, timerValues):
        day, _ = key
        state = self.seen.get()
        old = pd.read_feather(io.BytesIO(state[0])) if state else None
        events = pd.concat([old, *(r[EVENT] for r in rows)], ignore_index=True)
        copies = events["event_id"].notna() & events.duplicated(["user_id", "kind", "event_id"])
        late = events.index >= (0 if old is None else len(old))
        late, events = late[~copies], events[~copies].reset_index(drop=True)
        if late.any():
            stored = io.BytesIO()
            events.to_feather(stored)
            self.seen.update((stored.getvalue(),))
        # One line of seconds for all senders, each so far from the next that no window reaches both.
        line = events.groupby(["user_id", "kind"], sort=False).ngroup().to_numpy(np.int64) * (DAY + 2 * self.window) \
            + events["at"].to_numpy(np.int64) - (day * DAY - self.window)
        counts, before = (events_within(np.sort(seconds), line, self.window) for seconds in (line, line[~late]))
        told = events[(counts >= self.least) & (counts > before) & (events["at"] // DAY == day)]
        yield told[["user_id", "kind", "at"]].assign(events=counts[told.index]).drop_duplicates()

    def close(self) -> None:
        pass


def payment_events(transfers: DataFrame, login_events: DataFrame) -> DataFrame:
    """``user_id``, ``kind``, ``event_id`` and ``at`` of transfers and failed logins.  Rows
    without a sender or a readable time are left out."""
    sent = transfers.select("user_id", F.lit("transfers").alias("kind"), F.col("transaction_id").alias("event_id"),
                            text_epoch("created_ts", strict=False).alias("at"))
    failed = login_events.where("login_success = 0").select(
        "user_id", F.lit("failed_logins").alias("kind"), F.lit(None).cast("string").alias("event_id"),
        text_epoch("login_ts", strict=False).alias("at"))
    return sent.union(failed).dropna(subset=["user_id", "at"])


def start_payment_alerts(spark: SparkSession, source_dir: str, notices: str, checkpoint: str, least: int = 5,
                         window_seconds: int = 3600, max_files_per_trigger: int | None = None) -> None:
    """Read all transfers and logins that have landed, and write a notice to ``notices`` for
    every second at which a sender has ``least`` events within ``window_seconds``.

    Each micro-batch writes its notices when it ends, exactly once; a restart goes on where
    the last run stopped.  Late rows count in full, whatever their age, so the state of old
    days is kept (in RocksDB, below ``checkpoint``).  The senders of a day share ``PARTS``
    states, so few of them are opened however many senders there are, and a busy sender's
    days are spread over the tasks.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    events = payment_events(table_stream(spark, source_dir, "transfers", max_files_per_trigger),
                            table_stream(spark, source_dir, "login_events", max_files_per_trigger))
    days = F.array_distinct(F.array(F.floor(F.col("at") / DAY), F.floor((F.col("at") + window_seconds) / DAY)))
    events = events.select("*", F.explode(days).alias("day"), F.pmod(F.xxhash64("user_id"), F.lit(PARTS)).alias("part"))
    found = events.groupBy("day", "part").transformWithStateInPandas(
        BurstCounter(least, window_seconds), NOTICE, "Append", "None")
    found.writeStream.format("parquet").option("path", notices).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start().awaitTermination()


def alerts_of(notices: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """One row for each alert: a sender's notices of one kind, each at most ``gap_seconds``
    after the one before."""
    points = notices.groupBy(F.struct("user_id", "kind").alias(GROUP), "at").agg(F.max("events").alias("events"))
    return sessions(points, "at", gap_seconds).groupBy(GROUP, "session").agg(
        F.min("at").alias("first_epoch"), F.max("at").alias("last_epoch"), F.max("events").alias("peak_events")) \
        .select(f"{GROUP}.user_id", f"{GROUP}.kind", "first_epoch", "last_epoch", "peak_events")


def live_payment_alerts(spark: SparkSession, source_dir: str, least: int = 5, window_seconds: int = 3600) -> DataFrame:
    """Senders' bursts of transfers and of failed logins, as told during the stream."""
    home = stream_home(spark, "payment-alerts", source_dir)
    start_payment_alerts(spark, source_dir, f"{home}/notices", f"{home}/checkpoint", least, window_seconds)
    return alerts_of(spark.read.schema(NOTICE).parquet(f"{home}/notices"), window_seconds)
