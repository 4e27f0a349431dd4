"""Jobs that have no reference SQL, and how they behave on failures and busy keys."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.timeline import DAY
from ledgerlens.plans import adhoc, audit, features, ingest
from ledgerlens.plans.rings import mule_ring_candidates
from ledgerlens.sources.store import TableStore, write_clustered
from ledgerlens.sources.tables import read_table
from tables import login, transfer, write_source


def test_user_sql_counts_every_transaction(spark, odd):
    rows = adhoc.run_user_sql(spark, odd).collect()
    txns = read_table(spark, odd, "transfers").select("transaction_id", "user_id").distinct()
    assert {r["user_id"]: r["transactions"] for r in rows} == \
        {r["user_id"]: r["count"] for r in txns.groupBy("user_id").count().collect()}


def test_preview_shows_raw_rows(spark, odd):
    rows = adhoc.transfers_preview(spark, odd)
    assert rows.count() == 5 and adhoc.transfers_preview(spark, odd, n=7).count() == 7
    assert rows.exceptAll(read_table(spark, odd, "transfers").select(rows.columns)).count() == 0


def test_audit_survives_an_unparseable_time(spark, scratch_dir):
    bad = ("T2", "U1", "R1", "2026-13-45 99:00:00", *transfer("T2", "U1", 5)[4:])
    src = write_source(spark, os.path.join(scratch_dir, "src"), transfers=[transfer("T1", "U1", 5), bad],
                       app_users=[("U1", "1970-01-01 00:01:00", "GB", 1990, "full", None, "web", "GB")])
    found = {r["check"]: r for r in audit.time_order_counts(spark, src).collect()}
    assert 1 in found["transaction before user signup"].asDict().values()


def test_few_senders_are_counted_exactly(spark):
    rows = spark.range(30_000).select((F.col("id") % 5000).cast("string").alias("recipient_id"), "id") \
        .where(F.col("id") < 5000 * (1 + F.col("recipient_id").cast("int") % 6)) \
        .withColumn("user_id", F.concat(F.lit("U"), "id"))
    wrong = features.approx_senders(rows).where(
        F.col("approx_distinct_senders") != 1 + F.col("recipient_id").cast("int") % 6)
    assert wrong.count() == 0


def test_a_failed_write_leaves_the_table(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    first = store.write(spark.range(3), "numbers")
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stop")).cast("long"))
                                   .otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        store.write_all({"numbers": spark.range(9), "others": broken})
    assert store.read("numbers").count() == 3
    store.write(spark.range(7), "numbers")
    assert store.read("numbers").count() == 7 and first.count() == 3


def test_an_earlier_result_reads_after_a_reload(spark, odd):
    logins = ingest.load_login_events(spark, odd)
    n = logins.count()
    ingest.load_payments(spark, odd)
    assert logins.count() == n


def test_a_busy_key_is_written_by_several_tasks(spark, scratch_dir):
    rows = spark.range(4000).select(F.lit("U7").alias("user_id"), F.col("id").alias("at"))
    stored = write_clustered(rows, "busy_key", os.path.join(scratch_dir, "busy"), "user_id", "at", buckets=8,
                             file_rows=1000)
    files = stored.groupBy(F.input_file_name()).count().collect()
    assert len(files) == 4 and max(r["count"] for r in files) < 1200


def test_a_failed_rewrite_leaves_the_clustered_table(spark, scratch_dir):
    def write(rows):
        return write_clustered(rows, "rewritten", os.path.join(scratch_dir, "t"), "id", "at", buckets=2)
    write(spark.range(9).withColumn("at", F.col("id")))
    with pytest.raises(Exception, match="stop"):
        write(spark.range(5).withColumn("at", F.when(F.col("id") == 4, F.raise_error(F.lit("stop")).cast("long")).otherwise(1)))
    assert spark.table("rewritten").count() == 9
    assert write(spark.range(3).withColumn("at", F.col("id"))).count() == 3


def test_ring_of_senders_by_hand(spark, scratch_dir):
    """The payments are made up: ten senders within a week, one of them too early to count."""
    week = 7 * DAY
    rows = [transfer(f"T{i}", f"U{i}", 1000 + i, device="shared" if i < 3 else f"D{i}") for i in range(10)]
    rows += [transfer("T10", "U10", 1000 + week, device="D10"), transfer("T11", "U1", 1000 + week + 1)]
    src = write_source(spark, os.path.join(scratch_dir, "src"), transfers=rows, partner_transfers=[],
                       login_events=[login("U5", 1, device="D6"), login(None, 1, device="D7")])
    found = sorted(tuple(r) for r in mule_ring_candidates(spark, src).collect())
    assert found == [("R1", 10, 1009, "D6", 2), ("R1", 10, 1009, "shared", 3)]
    assert mule_ring_candidates(spark, src, min_senders=11).count() == 0


def test_clustering_shuffles_the_rows_once(spark, scratch_dir, monkeypatch):
    """Without broadcasts of their own accord, the keys with many rows still need no shuffle join."""
    frame = type(spark.range(1))
    plans, write = [], frame.write.fget
    monkeypatch.setattr(frame, "write", property(
        lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df)))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        write_clustered(spark.range(50).selectExpr("id % 3 AS user_id", "id AS at"), "dealt_once",
                        os.path.join(scratch_dir, "once"), "user_id", "at", file_rows=10)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in plans[-1] and spark.table("dealt_once").count() == 50
