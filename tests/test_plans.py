"""Physical plans: no nested-loop or Cartesian joins, no Python UDFs, filters and
column pruning reach the Parquet scan, bucketed tables skip the window shuffle."""

import os
import re

from pyspark.sql import functions as F

from ledgerlens.operators import timeline
from ledgerlens.operators.timeline import BUCKET, GROUP, default_bucket_seconds, spread
from ledgerlens.plans import adhoc, audit, features, spam
from ledgerlens.plans.timelines import sender_timeline


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_plan_has_no_nested_loops_or_udfs(spark, odd):
    df = features.feature_table_frame(features.transactions(spark, odd), features.logins(spark, odd),
                                      features.users(spark, odd), features.recipients(spark, odd))
    p = plan(df)
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in p


def test_as_of_and_interval_plans_are_windows_not_joins(spark, odd):
    p = plan(features.point_in_time_signals_frame(features.transactions(spark, odd),
                                                  features.logins(spark, odd)))
    assert "Window" in p and "NestedLoop" not in p


def test_lookup_pushes_filter_and_prunes_columns(spark, odd):
    p = plan(adhoc.transaction_lookup(spark, odd))
    assert "PushedFilters: [IsNotNull(transaction_id), EqualTo(transaction_id,T000000000042)]" in p
    assert "ReadSchema: struct<transaction_id:string,send_amount:double>" in p


def test_spam_scoring_has_no_python(spark, odd):
    p = plan(spam.sms_predict_test(spark, odd))
    assert "Python" not in p and "NestedLoop" not in p


def test_audit_reads_transfers_five_times(spark, odd):
    files = [line for line in plan(audit.audit_payments(spark, odd)).splitlines()
             if "FileScan" in line and "transfers.parquet" in line]
    assert 0 < len(files) <= 5


def scans_of_transfers(df) -> int:
    return sum("FileScan" in line and "transfers.parquet" in line for line in plan(df).splitlines())


def test_features_read_transfers_a_few_times(spark, odd):
    """What recipients received is counted and stored first, in one scan more."""
    txns, recipients = features.transactions(spark, odd), features.recipients(spark, odd)
    assert 0 < scans_of_transfers(features.recipient_frame(txns, recipients)) + 1 <= 4
    table = features.feature_table_frame(txns, features.logins(spark, odd), features.users(spark, odd), recipients,
                                         features.transaction_rows(spark, odd))
    assert 0 < scans_of_transfers(table) + 1 <= 6


def test_features_shuffle_transactions_twice(spark, odd):
    """Once to the senders and once to the recipients; the small tables are broadcast here."""
    table = features.feature_table_frame(features.transactions(spark, odd), features.logins(spark, odd),
                                         features.users(spark, odd), features.recipients(spark, odd),
                                         features.transaction_rows(spark, odd))
    exchanges = [line for line in plan(table).splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2


def test_no_bucket_holds_many_logins(spark):
    """The attacked account has a tenth of all logins; its busiest bucket must stay small."""
    logins = features.logins(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    bucketed = spread(logins.where("login_epoch is not null"), "user_id", "login_epoch", default_bucket_seconds(43200))
    largest = bucketed.groupBy(GROUP, BUCKET).count().agg(F.max("count")).first()[0]
    assert largest <= 0.001 * logins.count()


def test_each_running_total_of_senders_is_computed_once(spark, odd):
    """Every frame costs a pass over the rows, and every total in it an addition a row."""
    out = sender_timeline(features.transaction_rows(spark, odd), features.logins(spark, odd), whole=1,
                          velocity_windows=(3600, 43200), failed_login_windows=(3600, 43200), prior_average=True)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    totals = re.findall(r"(sum|count)\((\S+)\) windowspecdefinition\(.*?RangeFrame, unboundedpreceding\$\(\), (-\d+)", plan)
    assert len(totals) == len(set(totals))
    assert {upto for _, _, upto in totals} == {"-2", "-7202", "-86402"}


def test_many_rows_are_not_gathered_into_few_tasks(spark, monkeypatch):
    """Adaptive execution would merge these small partitions into one."""
    rows = spark.range(4000).withColumn("key", F.col("id") % 500)
    monkeypatch.setattr(timeline, "TASK_ROWS", 100)
    tasks = timeline.gather(rows, 4000, "key").groupBy(F.spark_partition_id()).agg(
        F.count("id").alias("rows"), F.collect_set("key").alias("keys")).collect()
    assert len(tasks) == 40 and max(t["rows"] for t in tasks) < 400
    assert sum(len(t["keys"]) for t in tasks) == 500
