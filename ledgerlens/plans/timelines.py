"""Point-in-time features of transactions, from the sender's and the recipient's time lines.

Times are whole epoch seconds.  Frames never look ahead: trailing intervals
end one second before the transaction, "to date" values use strictly earlier
seconds, and only logins may share the transaction's second ("at or before").
Transactions with a null time get the empty-history values (0 counts, null
sums and times) and never enter another transaction's frames.

Each function takes typed transactions (one row per id) and returns them with
feature columns added, so the two time lines can be chained without joining
feature groups back together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.predicates import differs
from ledgerlens.operators.timeline import (BUCKET, BUSY_ROWS, DAY, GROUP, PRIMARY, CarrySpec, Frames,
                                           add_carry, busy_keys, default_bucket_seconds, drop_internal,
                                           gather, group_key, primary_only, spread, totals_before)
from ledgerlens.session import pinned

# Exact type for money sums, so differences of prefix sums are exact.
MONEY = "decimal(38,10)"


def window_label(seconds: int) -> str:
    """3600 -> '1h', 43200 -> '12h', 2592000 -> '30d'."""
    if seconds % 86400 == 0:
        return f"{seconds // 86400}d"
    if seconds % 3600 == 0:
        return f"{seconds // 3600}h"
    return f"{seconds}s"


def _side_rows(txns: DataFrame, time: str) -> DataFrame:
    return txns.withColumn("_tl_t", F.col(time)).withColumn("_tl_side", F.lit(1))


def _whole_timelines(rows: DataFrame, n: int) -> DataFrame:
    """``n`` ``rows`` of sender time lines, each line in one task and one bucket, without exact
    copies of transactions and with the ``_first_use`` of each transaction's device.

    Copies are equal in sender, device and time, so they are neighbours there.
    """
    uses = Window.partitionBy("user_id", "device_id").orderBy("_tl_o", "transaction_id")
    is_txn = F.col("_tl_side") == 1
    return (gather(rows, n, "user_id")
            .withColumns({"_before": F.lag("transaction_id").over(uses),
                          "_first_use": F.min(F.when(is_txn, F.col("_tl_t"))).over(uses)})
            .where(~is_txn | F.col("_before").isNull() | (F.col("_before") != F.col("transaction_id")))
            .withColumns({GROUP: F.col("user_id"), BUCKET: F.when(F.col("_tl_t").isNotNull(), F.lit(0)),
                          PRIMARY: F.lit(True)}).drop("_before"))


def sender_timeline(txns: DataFrame, logins: DataFrame | None = None, *,
                    velocity_windows: tuple[int, ...] = (),
                    failed_login_windows: tuple[int, ...] = (),
                    prior_average: bool = False,
                    last_login: bool = False,
                    success_login: bool = False,
                    bucket_seconds: int | None = None,
                    base: DataFrame | None = None,
                    whole: int | None = None) -> DataFrame:
    """Sender features in one pass over the union of transactions and logins.

    Adds, as requested:

    * ``txns_prior_<w>``, ``amount_sent_prior_<w>``: the same user's other
      transactions with time in [t-w, t-1] (count; sum of non-null amounts,
      null if none).  A null user_id is a group of its own.
    * ``failed_logins_prior_<w>``: logins with ``login_success = 0`` in [t-w, t-1].
    * ``prior_avg_amount``, ``amount_vs_prior_avg``: mean amount of strictly
      earlier transactions, and the ratio (null for a zero or missing mean).
    * ``last_login_ts``, ``last_login_ip_country``, ``last_login_epoch``: the
      latest login at or before t, failed ones included.
    * ``seconds_since_success_login``: t minus the latest successful login at or before t.

    Logins with a null user or time never match.  The ordering key puts logins
    before transactions of the same second, so "at or before" and "prior"
    frames are both single range frames.  Trailing intervals of transactions and of
    logins share their frames, as each frame costs a pass over the rows.

    ``base`` (default ``txns``) holds the plain transactions (one row per id)
    the to-date carries are taken from; pass it when ``txns`` already carries
    columns computed upstream, so that the carry does not recompute them.
    Only its user, time and amount are read, so its de-duplication shuffles
    thin rows.

    With ``whole``, the number of rows, a task takes all rows of a sender, which must not be
    busy (see ``busy_keys``).  The rows are then shuffled once, without buckets and carries.
    ``txns`` may hold exact copies, and ``is_new_device`` is added.
    """
    lg = None
    if logins is not None:
        lg = (logins.where(F.col("user_id").isNotNull() & F.col("login_epoch").isNotNull())
              .select("user_id",
                      F.col("login_epoch").alias("_tl_t"),
                      F.lit(0).alias("_tl_side"),
                      F.col("login_ts").alias("_l_ts"),
                      F.col("ip_country").alias("_l_country"),
                      F.col("login_success").alias("_l_success")))
    rows = _side_rows(txns, "created_epoch")
    base_rows = _side_rows((base if base is not None else txns)
                           .select("user_id", "created_epoch", "send_amount"), "created_epoch")
    if lg is not None:
        rows = rows.unionByName(lg, allowMissingColumns=True)
        base_rows = base_rows.unionByName(lg, allowMissingColumns=True)
    rows = rows.withColumn("_tl_o", F.col("_tl_t") * 2 + F.col("_tl_side"))
    lookback = max([*velocity_windows, *failed_login_windows, 0])
    bucket = bucket_seconds or default_bucket_seconds(lookback)
    # Only what a trailing interval counts is copied into the next bucket.
    counted = F.lit(False)
    if velocity_windows:
        counted = counted | (F.col("_tl_side") == 1)
    if failed_login_windows:
        counted = counted | (F.col("_l_success") == 0)
    sp = _whole_timelines(rows, whole) if whole is not None else \
        spread(rows, "user_id", "_tl_t", bucket, lookback, replicate=counted)
    fr = Frames("_tl_o")
    is_txn = F.col("_tl_side") == 1
    is_login = F.col("_tl_side") == 0
    no_time = F.col("_tl_t").isNull()
    amount = F.col("send_amount").cast(MONEY)

    exprs: dict[str, Column] = {}
    for w in velocity_windows:
        lab = window_label(w)
        exprs[f"txns_prior_{lab}"] = fr.trailing_count(is_txn, -2 * w - 1, -2)
        exprs[f"amount_sent_prior_{lab}"] = fr.trailing_sum(amount, is_txn, -2 * w - 1, -2)
    for w in failed_login_windows:
        lab = window_label(w)
        exprs[f"failed_logins_prior_{lab}"] = fr.trailing_count(
            is_login & (F.col("_l_success") == 0), -2 * w - 1, -2)
    specs: list[CarrySpec] = []
    login_struct = F.struct(F.col("_tl_t").alias("epoch"), F.col("_l_country").alias("country"),
                            F.col("_l_ts").alias("ts"))
    if prior_average:
        paid = F.when(is_txn, amount)
        paid = paid if whole is not None else primary_only(paid)  # whole lines have no context rows
        exprs["_pa_sum"] = fr.prefix(F.sum(paid), -2)
        exprs["_pa_n"] = fr.prefix(F.count(paid), -2)
        specs += [CarrySpec("_pa_sum", "sum", F.when(is_txn, amount)),
                  CarrySpec("_pa_n", "sum", F.when(is_txn & amount.isNotNull(), F.lit(1)))]
    # An in-bucket value is always later than the carry of earlier buckets.
    # Logins sharing the latest second are told apart by the greatest
    # (country, text), so reruns pick the same one.
    if last_login:
        exprs["_last_login"] = fr.prefix(F.max(primary_only(F.when(is_login, login_struct))), -1)
        specs.append(CarrySpec("_last_login", "latest", F.when(is_login, login_struct)))
    if success_login:
        # Rows are in time order, so the latest success so far is the last one.
        ok = is_login & (F.col("_l_success") == 1)
        exprs["_last_success"] = fr.prefix(
            F.last(primary_only(F.when(ok, F.col("_tl_t"))), ignorenulls=True), -1)
        specs.append(CarrySpec("_last_success", "latest", F.when(ok, F.col("_tl_t"))))

    out = sp.withColumns(fr.totals).withColumns(exprs).where(F.col(PRIMARY) & is_txn).drop(*fr.totals)
    if specs and whole is None:
        out = add_carry(out, spread(base_rows, "user_id", "_tl_t", bucket), specs)

    final: dict[str, Column] = {}
    for w in velocity_windows:
        lab = window_label(w)
        final[f"txns_prior_{lab}"] = F.when(no_time, F.lit(0)).otherwise(
            F.col(f"txns_prior_{lab}")).cast("long")
        final[f"amount_sent_prior_{lab}"] = F.when(no_time, F.lit(None)).otherwise(
            F.col(f"amount_sent_prior_{lab}")).cast("double")
    for w in failed_login_windows:
        lab = window_label(w)
        final[f"failed_logins_prior_{lab}"] = F.when(no_time, F.lit(0)).otherwise(
            F.col(f"failed_logins_prior_{lab}")).cast("long")
    if prior_average:
        n = F.coalesce(F.col("_pa_n"), F.lit(0))
        avg = F.when(~no_time & (n > 0), F.col("_pa_sum").cast("double") / n)
        final["prior_avg_amount"] = avg
        final["amount_vs_prior_avg"] = F.when(avg != 0, F.col("send_amount") / avg)
    if last_login:
        last = F.when(~no_time, F.col("_last_login"))
        final["last_login_epoch"] = last["epoch"]
        final["last_login_ip_country"] = last["country"]
        final["last_login_ts"] = last["ts"]
    if success_login:
        final["seconds_since_success_login"] = F.when(
            ~no_time, F.col("created_epoch") - F.col("_last_success"))
    if whole is not None:
        final["is_new_device"] = _is_new_device()
    out = out.withColumns(final)
    return drop_internal(out).drop("_tl_t", "_tl_side", "_tl_o", "_l_ts", "_l_country",
                                   "_l_success", "_pa_sum", "_pa_n", "_last_login", "_last_success", "_first_use")


def _received(txns: DataFrame, window_seconds: int | None, distinct_senders: bool = True,
              bucket_seconds: int = DAY) -> DataFrame:
    """``_to``, ``_for`` (a second) and what the recipient had received before it."""
    paid = txns.where(F.col("created_epoch").isNotNull()) \
        .select(group_key(F.col("recipient_id")).alias(GROUP), F.col("created_epoch").alias("_at"), "user_id")
    none = F.lit(0).cast("long")
    new = F.lit(0)
    if distinct_senders:
        turn = F.row_number().over(Window.partitionBy(GROUP, "user_id").orderBy("_at"))
        new = ((turn == 1) & F.col("user_id").isNotNull()).cast("int")
    seconds = pinned(paid.withColumn("_new", new).groupBy(GROUP, "_at")
                     .agg(F.count(F.lit(1)).alias("_paid"), F.sum("_new").alias("_new")))
    points = seconds.select("*", F.col("_at").alias("_for"), F.lit(1).alias("_sign"))
    if window_seconds:
        points = points.union(seconds.select(GROUP, F.col("_at") - window_seconds, none, none, "_at", F.lit(-1)))
    totals = totals_before(points, "_at", ["_paid", "_new"], bucket_seconds)
    values = {}
    if window_seconds:
        values[f"recipient_txns_prior_{window_label(window_seconds)}"] = F.sum(F.col("before__paid") * F.col("_sign"))
    if distinct_senders:
        values["recipient_distinct_senders"] = F.max(F.when(F.col("_sign") == 1, F.col("before__new")))
    return totals.groupBy(F.col(GROUP).alias("_to"), "_for").agg(*[v.alias(n) for n, v in values.items()])


def recipient_timeline(txns: DataFrame, *, window_seconds: int | None = 30 * DAY,
                       distinct_senders: bool = True, bucket_seconds: int = DAY,
                       base: DataFrame | None = None) -> DataFrame:
    """Recipient features from the running totals of each recipient's time line.

    * ``recipient_txns_prior_<w>``: other transactions to the same recipient,
      from any sender, with time in [t-w, t-1].
    * ``recipient_distinct_senders``: distinct non-null senders among the
      recipient's transactions at strictly earlier seconds.

    Both depend on the recipient and the second alone, so they are computed on
    one thin row per recipient and second, stored before it is used.  The trailing count is the running
    total at t less the one at t-w; a sender counts from its first payment on.
    A null recipient_id is a group of its own.  ``base`` (default ``txns``) holds
    the plain transactions that are counted, one row per id.
    """
    found = _received(base if base is not None else txns, window_seconds, distinct_senders, bucket_seconds)
    out = txns.join(found, (group_key(txns["recipient_id"]) == found["_to"])
                    & (txns["created_epoch"] == found["_for"]), "left").drop("_to", "_for")
    return out.withColumns({n: F.coalesce(n, F.lit(0)).cast("long") for n in found.columns[2:]})


def recipient_history(txns: DataFrame, recipients: DataFrame, *, window_seconds: int = 30 * DAY,
                      base: DataFrame | None = None, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """The columns of ``recipient_timeline`` and ``recipient_age``, with ``txns`` shuffled once.

    A task takes all transactions to a recipient.  Those to a busy one are dealt by their
    second and get what ``recipient_timeline`` finds for it.  ``base`` (default ``txns``)
    holds the plain transactions.  Both may hold exact copies, which are dropped.
    """
    base = base if base is not None else txns
    busy, n = busy_keys(base, "recipient_id", busy_rows)
    is_busy = F.xxhash64("recipient_id").isin(busy)
    t, to = F.col("created_epoch"), group_key(F.col("recipient_id"))
    names = [f"recipient_txns_prior_{window_label(window_seconds)}", "recipient_distinct_senders"]

    rows = txns.withColumns({GROUP: to, BUCKET: F.coalesce(F.when(is_busy, t), F.lit(0))})
    # Without busy recipients the bucket is a constant, which windows and joins leave out.
    rows = gather(rows, n, *[GROUP, BUCKET][:2 if busy else 1])
    payments = Window.partitionBy(GROUP, BUCKET, "user_id").orderBy(t.asc_nulls_last(), "transaction_id")
    new = (F.row_number().over(payments) == 1) & F.col("user_id").isNotNull() & t.isNotNull()
    rows = rows.withColumns({"_new": new.cast("int"), "_before": F.lag("transaction_id").over(payments)}) \
        .where(F.col("_before").isNull() | (F.col("_before") != F.col("transaction_id")))
    fr = Frames("created_epoch")
    values = [fr.trailing_count(t.isNotNull(), -window_seconds, -1), fr.prefix(F.sum("_new"), -1)]
    rows = rows.withColumns(fr.totals).withColumns(dict(zip(["_paid", "_senders"], values))).drop(*fr.totals)

    accounts = recipients.select(to.alias(GROUP), F.lit(0).cast("long").alias(BUCKET), t.alias("_r_created"), is_busy.alias("_busy"))
    about = accounts.where(~F.col("_busy")).drop("_busy")
    found = dict.fromkeys(names, F.lit(None))
    if busy:
        received = _received(base.where(is_busy).dropDuplicates(["transaction_id"]), window_seconds)
        few = F.broadcast(accounts.where("_busy").select(F.col(GROUP).alias("_to"), "_r_created"))
        about = about.unionByName(received.join(few, "_to", "left").withColumnsRenamed({"_to": GROUP, "_for": BUCKET}),
                                  allowMissingColumns=True)
        found = {n: F.col(n) for n in names}
    out = rows.join(about, [GROUP, BUCKET], "left")
    out = out.withColumns({n: F.when(t.isNull(), F.lit(0)).otherwise(F.coalesce(found[n], F.col(v), F.lit(0))).cast("long")
                           for n, v in zip(names, ["_paid", "_senders"])})
    return out.withColumn("recipient_age_seconds", t - F.col("_r_created")) \
        .drop(GROUP, BUCKET, "_new", "_before", "_paid", "_senders", "_r_created")


def _is_new_device() -> Column:
    return F.when(F.col("device_id").isNull(), F.lit(None).cast("boolean")) \
        .otherwise(~F.coalesce(F.col("_first_use") < F.col("created_epoch"), F.lit(False)))


def new_device_flags(txns: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """``is_new_device``: no earlier-second transaction of the same user from the device.

    Null when the device is unknown.  The first use of each (user, device) is
    an aggregate that combines map-side; a null user_id is a group of its own.
    ``base`` (default ``txns``) supplies the rows the first uses are taken
    from; exact copies do not change a minimum, so raw rows will do.
    """
    first = ((base if base is not None else txns).where(F.col("device_id").isNotNull() & F.col("created_epoch").isNotNull())
             .groupBy("user_id", "device_id")
             .agg(F.min("created_epoch").alias("_first_use"))
             .withColumnRenamed("user_id", "_fu").withColumnRenamed("device_id", "_fd"))
    joined = txns.join(first, txns["user_id"].eqNullSafe(first["_fu"])
                       & (txns["device_id"] == first["_fd"]), "left")
    return joined.withColumn("is_new_device", _is_new_device()).drop("_fu", "_fd", "_first_use")


def residence_mismatch(txns: DataFrame, users: DataFrame) -> DataFrame:
    """``residence_country`` of the sender and ``residence_mismatch`` against the
    transaction's address country (null-safe: one null side is a mismatch)."""
    u = users.select(F.col("user_id").alias("_ru"), "residence_country")
    joined = txns.join(u, txns["user_id"] == u["_ru"], "left").drop("_ru")
    return joined.withColumn("residence_mismatch",
                             differs(F.col("ip_country"), F.col("residence_country")))


def recipient_age(txns: DataFrame, recipients: DataFrame) -> DataFrame:
    """``recipient_age_seconds``: t minus the recipient's creation epoch; negative kept."""
    r = recipients.select(F.col("recipient_id").alias("_rr"),
                          F.col("created_epoch").alias("_r_created"))
    joined = txns.join(r, txns["recipient_id"] == r["_rr"], "left").drop("_rr")
    return (joined.withColumn("recipient_age_seconds", F.col("created_epoch") - F.col("_r_created"))
            .drop("_r_created"))


def context_flags(txns: DataFrame, threshold: float = 1000.0, margin: float = 0.1,
                  night_start: int = 0, night_end: int = 5) -> DataFrame:
    """Hour, night (hours ``night_start``..``night_end``), near-reporting-threshold
    (``(1 - margin) * threshold <= amount < threshold``) and failed-status flags."""
    hour = F.col("created_hour")
    amount = F.col("send_amount")
    return txns.withColumns({
        "is_night": hour.between(night_start, night_end),
        "near_threshold": (amount >= F.lit((1 - margin) * threshold)) & (amount < F.lit(threshold)),
        "is_failed": F.col("status").eqNullSafe(F.lit("failed")),
    })


def last_login_mismatch(txns_with_login: DataFrame) -> DataFrame:
    """``txn_ip_country`` and ``ip_country_mismatch`` against the latest login."""
    return txns_with_login.withColumns({
        "txn_ip_country": F.col("ip_country"),
        "ip_country_mismatch": differs(F.col("ip_country"), F.col("last_login_ip_country")),
    })


__all__ = ["sender_timeline", "recipient_timeline", "recipient_history", "new_device_flags", "residence_mismatch",
           "recipient_age", "context_flags", "last_login_mismatch", "window_label",
           "GROUP", "BUCKET"]
