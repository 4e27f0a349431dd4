"""Streams over landing folders: several files, late and repeated rows, restarts."""

import os

from pyspark.sql import functions as F

from ledgerlens.operators.compare import same_rows
from ledgerlens.plans import features, ingest
from ledgerlens.sources.tables import read_table
from ledgerlens.streaming import jobs


def land(df, folder, name, parts, key):
    """Write ``df`` as ``parts`` files below ``folder/<name>.parquet``, one per slice of ``key``."""
    path = os.path.join(folder, f"{name}.parquet")
    for i in range(parts):
        df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i).coalesce(1) \
            .write.mode("append").parquet(path)
    return path


def test_login_ingest_survives_restart(spark, odd, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    logins = read_table(spark, odd, "login_events")
    first = logins.where(F.col("device_id").isNull() | (F.col("device_id") < "M"))
    land(first, landing, "login_events", 2, F.col("login_ts"))
    table, ckpt = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "ck")
    jobs.start_login_ingest(spark, landing, table, ckpt)
    land(logins.exceptAll(first), landing, "login_events", 1, F.col("login_ts"))
    jobs.start_login_ingest(spark, landing, table, ckpt)
    jobs.start_login_ingest(spark, landing, table, ckpt)
    assert same_rows(spark.read.parquet(table), ingest.type_login_events(logins))


def test_transfer_ingest_merges_late_and_repeated_rows(spark, odd, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    land(read_table(spark, odd, "transfers"), landing, "transfers", 3, F.col("created_ts"))
    table, ckpt = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "ck")
    jobs.start_transfer_ingest(spark, landing, table, ckpt)
    jobs.start_transfer_ingest(spark, landing, table, ckpt)
    assert same_rows(ingest.read_transactions_table(spark, table),
                     ingest.type_transactions(read_table(spark, odd, "transfers")))


def test_feature_upkeep_reflects_late_rows(spark, odd, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    for name in ["app_users", "recipients"]:
        read_table(spark, odd, name).write.parquet(os.path.join(landing, f"{name}.parquet"))
    # slices by a hash of the row, so every file holds rows from all over the time line
    land(read_table(spark, odd, "transfers"), landing, "transfers", 3, F.col("transaction_id"))
    land(read_table(spark, odd, "login_events"), landing, "login_events", 2, F.col("login_ts"))
    got = jobs.stream_fraud_features(spark, landing, home=os.path.join(scratch_dir, "home"),
                                     max_files_per_trigger=1)
    want = features.feature_table_frame(features.transactions(spark, odd), features.logins(spark, odd),
                                        features.users(spark, odd), features.recipients(spark, odd))
    assert same_rows(got, want)


def test_feature_upkeep_replayed_login_batch_changes_nothing(spark, odd, scratch_dir):
    upkeep = jobs.FeatureUpkeep(spark, odd, os.path.join(scratch_dir, "replay"))
    upkeep.on_transfers(read_table(spark, odd, "transfers"), 0)
    logins = read_table(spark, odd, "login_events")
    upkeep.on_logins(logins, 0)
    upkeep.on_logins(logins, 0)
    want = features.feature_table_frame(features.transactions(spark, odd), features.logins(spark, odd),
                                        features.users(spark, odd), features.recipients(spark, odd))
    assert same_rows(upkeep.features(), want)


def test_upkeep_reads_logins_of_affected_senders_only(spark, odd, scratch_dir):
    upkeep = jobs.FeatureUpkeep(spark, odd, os.path.join(scratch_dir, "few"))
    logins = read_table(spark, odd, "login_events")
    upkeep.on_logins(logins, 0)
    one = logins.where("user_id is not null").select("user_id").limit(1).collect()
    found = upkeep.logins_of(spark.createDataFrame(one))
    assert same_rows(found, ingest.type_login_events(logins.where(F.col("user_id") == one[0][0])))
    scan = next(x for x in found._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in x)
    assert "PartitionFilters: [isnotnull(part" in scan


def test_a_folder_table_behind_a_uri(spark, odd, scratch_dir, monkeypatch):
    landing = os.path.join(scratch_dir, "landing")
    logins = read_table(spark, odd, "login_events").limit(50)
    land(logins, landing, "login_events", 2, F.col("login_ts"))
    home = jobs.stream_home(spark, "x", f"file://{landing}")
    assert jobs.stream_login_ingest(spark, f"file://{landing}").count() == 50
    monkeypatch.chdir(scratch_dir)
    assert jobs.stream_home(spark, "x", f"file://{landing}") == home
    assert jobs.stream_login_ingest(spark, f"file://{landing}").count() == 50


def test_inbox_scores_each_message_once(spark, odd, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    inbox, corpus = read_table(spark, odd, "sms_inbox"), read_table(spark, odd, "sms_corpus")
    corpus.write.parquet(os.path.join(landing, "sms_corpus.parquet"))
    land(inbox.where("inbox_id % 2 = 0"), landing, "sms_inbox", 1, F.col("inbox_id"))
    jobs.stream_sms_scoring(spark, landing)
    land(inbox, landing, "sms_inbox", 1, F.col("inbox_id"))
    scored = jobs.stream_sms_scoring(spark, landing)
    assert scored.count() == inbox.select("inbox_id").distinct().count()
    from ledgerlens.plans.spam import sms_score_inbox
    assert same_rows(scored.select("inbox_id", "known_tokens", "predicted_spam"),
                     sms_score_inbox(spark, odd).select("inbox_id", "known_tokens", "predicted_spam"))


def test_a_first_run_makes_each_feature_row_once(spark, odd, scratch_dir):
    """The logins are stored by the time the transfers come."""
    home = os.path.join(scratch_dir, "home")
    rows = jobs.stream_fraud_features(spark, odd, home=home).count()
    assert 0 < spark.read.parquet(f"{home}/sender_features").count() == rows
