"""Small made-up payment tables for unit tests, written as a source folder."""

from __future__ import annotations

import datetime as dt
import os

from ledgerlens import schemas

EPOCH0 = dt.datetime(1970, 1, 1)


def ts(epoch: int | None) -> str | None:
    """Zone-less timestamp text of whole epoch seconds."""
    if epoch is None:
        return None
    return (EPOCH0 + dt.timedelta(seconds=epoch)).strftime("%Y-%m-%d %H:%M:%S")


def transfer(tid, user, epoch, amount=1.0, recipient="R1", device="D1", ip="GB.1.1", status="completed",
             reason=None):
    amount = None if amount is None else float(amount)
    return (tid, user, recipient, ts(epoch), amount, "GBP", None if amount is None else amount * 10, "KES", 10.0, 0.0,
            "debit_card", "bank", device, ip, status, reason)


def login(user, epoch, success=1, ip="GB.1.1", device="D1"):
    return (user, ts(epoch), device, ip, "iOS", success, "pin")


def write_source(spark, folder: str, **tables) -> str:
    """Write the given raw tables (lists of tuples) as ``<name>.parquet`` folders."""
    os.makedirs(folder, exist_ok=True)
    defaults = {"app_users": [], "recipients": [], "login_events": [], "transfers": []}
    for name, rows in {**defaults, **tables}.items():
        spark.createDataFrame(rows, schemas.RAW[name]).coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
