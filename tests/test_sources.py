"""Sources and stored tables: CSV dialect, keyed merge, append by name, layout."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators.compare import differences, same_rows
from ledgerlens.plans import ingest
from ledgerlens.sources.csv import read_csv, read_messages
from ledgerlens.sources.store import append_by_name, compact_merged, merge_by_key, read_merged
from ledgerlens.sources.tables import read_table


def test_csv_binds_by_header_and_keeps_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t.csv")
    # made-up export: shuffled columns, quoted commas and line breaks, NA kept as text
    with open(path, "w", encoding="utf-8") as f:
        f.write('status,send_amount,transaction_id,user_id\n')
        f.write('"completed, late",12.5,T1,NA\n')
        f.write('"line\nbreak ""q""",,T2,\n')
    df = read_csv(spark, path, schemas.TRANSFERS.__class__(
        [schemas.TRANSFERS[c] for c in ["transaction_id", "user_id", "send_amount", "status"]]))
    got = {r["transaction_id"]: r for r in df.collect()}
    assert got["T1"]["user_id"] == "NA" and got["T1"]["send_amount"] == 12.5
    assert got["T1"]["status"] == "completed, late"
    assert got["T2"]["user_id"] is None and got["T2"]["send_amount"] is None
    assert got["T2"]["status"] == 'line\nbreak "q"'


def test_latin1_messages_keep_crlf(spark, scratch_dir):
    path = os.path.join(scratch_dir, "m.csv")
    # made-up message export in ISO-8859-1 with a quoted CR LF
    with open(path, "wb") as f:
        f.write('msg_id,v1,v2,v3,v4\n1,spam,"Win £5\r\nnow, café",,\n2,ham,,,\n'.encode("latin-1"))
    got = {r["msg_id"]: r for r in read_messages(spark, path).collect()}
    assert got[1]["v2"] == "Win £5\r\nnow, café"
    assert got[2]["v2"] is None and got[2]["v3"] is None


def test_merge_is_idempotent_and_order_free(spark, odd, scratch_dir):
    path = os.path.join(scratch_dir, "txns")
    raw = read_table(spark, odd, "transfers")
    tagged = raw.withColumn("_b", F.pmod(F.xxhash64(*raw.columns), F.lit(3)))
    for b in [2, 0, 2, 1, 0]:
        ingest.merge_transactions_batch(spark, tagged.where(F.col("_b") == b).drop("_b"), path)
    merged = ingest.read_transactions_table(spark, path)
    assert same_rows(merged, ingest.type_transactions(raw))


def test_merge_restart_after_failed_batch(spark, odd, scratch_dir):
    path = os.path.join(scratch_dir, "txns-restart")
    raw = read_table(spark, odd, "transfers")
    tagged = raw.withColumn("_b", F.pmod(F.xxhash64(*raw.columns), F.lit(3)))
    batch = {b: tagged.where(F.col("_b") == b).drop("_b") for b in range(3)}
    ingest.merge_transactions_batch(spark, batch[0], path)
    stored = ingest.read_transactions_table(spark, path)
    before = spark.createDataFrame(stored.collect(), stored.schema)
    # made-up broken timestamp: the write of this batch fails inside its tasks
    broken = batch[1].withColumn("created_ts", F.when(F.col("user_id").isNotNull(),
                                                      F.lit("2026-13-45 99:00:00"))
                                 .otherwise(F.col("created_ts")))
    with pytest.raises(Exception):
        ingest.merge_transactions_batch(spark, broken, path)
    assert same_rows(ingest.read_transactions_table(spark, path), before)
    for b in [0, 1, 2]:
        ingest.merge_transactions_batch(spark, batch[b], path)
    assert same_rows(ingest.read_transactions_table(spark, path), ingest.type_transactions(raw))


def test_append_matches_columns_by_name(spark, scratch_dir):
    path = os.path.join(scratch_dir, "logins")
    first = spark.createDataFrame([("U1", "x")], "user_id string, os string")
    assert append_by_name(first, path) == 1
    second = spark.createDataFrame([("iOS", "U2"), ("Android", "U3")], "os string, user_id string")
    assert append_by_name(second, path) == 2
    rows = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert rows == [("U1", "x"), ("U2", "iOS"), ("U3", "Android")]


def test_a_resent_id_with_a_new_date_gives_one_row(spark, scratch_dir):
    path = os.path.join(scratch_dir, "keyed")
    for rows in ([("a", "2026-01-01"), ("b", "2026-01-01")], [("a", "2026-02-02")], [("a", "2026-02-02")]):
        merge_by_key(spark.createDataFrame(rows, "id string, day string"), path, "id")
    assert sorted(tuple(r) for r in read_merged(spark, path, "id").collect()) == [("a", "2026-02-02"), ("b", "2026-01-01")]


def test_compaction_keeps_rows_and_takes_later_batches(spark, scratch_dir):
    path = os.path.join(scratch_dir, "keyed")

    def merge(*rows):
        merge_by_key(spark.createDataFrame(rows, "id string, day string"), path, "id")

    def found():
        return sorted(tuple(r) for r in read_merged(spark, path, "id").collect())

    merge(("a", "old"), ("b", "old"))
    merge(("a", "new"))
    earlier = read_merged(spark, path, "id")
    compact_merged(spark, path, "id")
    assert found() == [("a", "new"), ("b", "old")]
    files = read_merged(spark, path, "id").inputFiles()
    assert spark.read.parquet(*files).count() == 2
    merge(("b", "new"), ("c", "new"))
    assert found() == [("a", "new"), ("b", "new"), ("c", "new")]
    compact_merged(spark, path, "id")
    assert found() == [("a", "new"), ("b", "new"), ("c", "new")]
    assert earlier.count() == 2


def test_clustered_tables_round_trip(spark, odd):
    stored = ingest.write_clustered_events(spark, odd, buckets=8)
    assert same_rows(stored.select(schemas.TRANSACTION_COLUMNS),
                     ingest.type_transactions(read_table(spark, odd, "transfers")))
    from pyspark.sql import Window
    w = Window.partitionBy("user_id").orderBy("created_epoch")
    p = stored.select("*", F.count("*").over(w))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in p


def test_load_replaces_and_fails_before_replacing(spark, odd, scratch_dir):
    counts = {r["table_name"]: r["row_count"] for r in ingest.load_payments(spark, odd).collect()}
    again = {r["table_name"]: r["row_count"] for r in ingest.load_payments(spark, odd).collect()}
    assert counts == again and counts["transactions"] == 15000
    bad = os.path.join(scratch_dir, "bad")
    for name in ["app_users", "recipients", "login_events", "transfers"]:
        df = read_table(spark, odd, name)
        if name == "transfers":
            df = df.withColumn("created_ts", F.when(F.col("transaction_id") == "T000000000005",
                                                    F.lit("2026-13-45 99:00:00")).otherwise(F.col("created_ts")))
        df.write.parquet(os.path.join(bad, f"{name}.parquet"))
    import pytest
    with pytest.raises(ValueError):
        ingest.load_payments(spark, bad)
    from ledgerlens.sources.store import TableStore
    assert TableStore.default(spark).read("transactions").count() == 15000


def test_rows_are_compared_with_their_repeats_and_nulls(spark):
    a, b, c = [spark.createDataFrame(rows, "x string, y string, z double") for rows in (
        [("a", None, 0.0), ("a", None, 0.0), ("b", "c", 1.0)], [("a", None, -0.0), ("b", "c", 1.0), ("a", None, 0.0)],
        [(None, "a", 0.0), ("a", None, 0.0), ("b", "c", 1.0)])]
    assert same_rows(a, b) and not same_rows(a, c) and not same_rows(a, a.distinct())
    assert sorted(r["n"] for r in differences(a, c).collect()) == [-1, 1]
