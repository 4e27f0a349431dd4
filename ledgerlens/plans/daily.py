"""Payments day by day: what to have ready tomorrow, and when failures changed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.plans.features import transactions
from ledgerlens.plans.timelines import MONEY

# Days of history behind a forecast.
HISTORY = 28


def currency(column: str) -> Column:
    """A currency without surrounding spaces, in upper case."""
    return F.upper(F.trim(column))


def expected_payouts(spark: SparkSession, source_dir: str, coverage: float = 0.8) -> DataFrame:
    """Forecast of each day's payouts per receive currency, with a range that holds
    ``coverage`` of the days, next to what was paid out.

    The forecast is the median of the 28 days before, and the range spans their middle
    part, a little wider than ``coverage`` because 28 days show the extremes too rarely.
    Days without payouts count as 0.
    """
    rows = transactions(spark, source_dir).select(
        currency("receive_currency").alias("receive_currency"), F.to_date("created_date").alias("day"), "receive_amount", "status")
    paid = rows.where("status = 'completed' and receive_currency is not null and day is not null") \
        .groupBy("receive_currency", "day").agg(F.coalesce(F.sum(F.col("receive_amount").cast(MONEY)).cast("double"), F.lit(0.0)).alias("paid"))
    end = F.date_add(F.lit(rows.agg(F.max("day")).first()[0]).cast("date"), 1)
    calendar = paid.groupBy("receive_currency").agg(F.min("day").alias("first")) \
        .select("receive_currency", "first", F.explode(F.sequence("first", end)).alias("day"))
    days = calendar.join(paid, ["receive_currency", "day"], "left").withColumn("paid", F.coalesce("paid", F.lit(0.0)))
    tail = max(0.0, (1 - coverage * (HISTORY + 1) / (HISTORY - 1)) / 2)
    before = Window.partitionBy("receive_currency").orderBy("day").rowsBetween(-HISTORY, -1)
    spread = F.percentile("paid", F.array(F.lit(tail), F.lit(0.5), F.lit(1 - tail))).over(before)
    return days.withColumn("spread", spread).where(F.col("day") >= F.date_add("first", HISTORY)).select(
        "receive_currency", F.col("day").alias("payout_date"), F.when(F.col("day") < end, F.col("paid")).alias("actual_amount"),
        F.col("spread")[1].alias("expected_amount"), F.col("spread")[0].alias("low_amount"), F.col("spread")[2].alias("high_amount"))


def periods(n: np.ndarray, failed: np.ndarray, min_gain: float) -> list[tuple[int, int]]:
    """First and last position of each run of days with one failure rate.

    A run is cut where two rates explain its days best, as long as that raises twice the
    log-likelihood by ``min_gain``; of equally good cuts the earliest counts.
    """
    def fit(total, bad):
        good = total - bad
        return bad * np.log(np.where(bad > 0, bad, 1) / np.where(bad > 0, total, 1)) \
            + good * np.log(np.where(good > 0, good, 1) / np.where(good > 0, total, 1))

    n, failed = (np.concatenate([[0], np.cumsum(x)]) for x in (n, failed))
    found, todo = [], [(0, len(n) - 1)]
    while todo:
        start, end = todo.pop()
        cut = np.arange(start + 1, end)
        gain = 2 * (fit(n[cut] - n[start], failed[cut] - failed[start]) + fit(n[end] - n[cut], failed[end] - failed[cut])
                    - fit(n[end] - n[start], failed[end] - failed[start]))
        if len(cut) and gain.max() >= min_gain:
            at = int(cut[np.flatnonzero(gain >= gain.max() - 1e-9)[0]])  # equal but for rounding
            todo += [(at, end), (start, at)]
        else:
            found.append((start, end - 1))
    return found


def failure_rate_breaks(spark: SparkSession, source_dir: str, min_gain: float = 10.83) -> DataFrame:
    """Periods with one share of failed transfers, per currency pair; each period but a
    pair's first starts with a break.

    10.83 is the gain that chance reaches once in a thousand cuts.  Transfers are counted
    by day first, so a pair is a few thousand rows however busy it is.
    """
    days = transactions(spark, source_dir).select(
        currency("send_currency").alias("send_currency"), currency("receive_currency").alias("receive_currency"),
        F.to_date("created_date").alias("day"), "status").dropna(subset=["send_currency", "receive_currency", "day"]) \
        .groupBy("send_currency", "receive_currency", "day") \
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "failed").alias("failed"))

    def split(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values("day", ignore_index=True)
        runs = periods(pair["n"].to_numpy(), pair["failed"].to_numpy(), min_gain)
        return pd.DataFrame([(pair["send_currency"][a], pair["receive_currency"][a], pair["day"][a], pair["day"][b],
                              pair["n"][a:b + 1].sum(), pair["failed"][a:b + 1].sum()) for a, b in runs])

    return days.groupBy("send_currency", "receive_currency").applyInPandas(
        split, "send_currency string, receive_currency string, from_date date, to_date date, transactions long, failures long") \
        .withColumn("failure_rate", F.col("failures") / F.col("transactions"))
