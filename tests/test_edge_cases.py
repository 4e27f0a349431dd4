"""Hand-worked cases at the edges of each rule: bounds, ties, nulls, tokenisers."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.predicates import ip_country
from ledgerlens.functions.text import normalize_text, scoring_tokens, training_tokens
from ledgerlens.functions.time import text_epoch
from ledgerlens.operators import naive_bayes as nb
from ledgerlens.plans import audit, features
from ledgerlens.plans.spam import split_frame
from tables import login, transfer, write_source


def by_id(df, col):
    return {r["transaction_id"]: r[col] for r in df.collect()}


def test_trailing_window_excludes_own_second(spark, scratch_dir):
    rows = [transfer(f"T{i}", "U1", t, a) for i, (t, a) in
            enumerate([(100, 1), (100, 2), (101, 4), (110, 8), (111, 16)])]
    src = write_source(spark, os.path.join(scratch_dir, "src"), transfers=rows)
    out = features.sender_timeline(features.transactions(spark, src), velocity_windows=(10,))
    counts, sums = by_id(out, "txns_prior_10s"), by_id(out, "amount_sent_prior_10s")
    assert [counts[f"T{i}"] for i in range(5)] == [0, 0, 2, 3, 2]
    assert [sums[f"T{i}"] for i in range(5)] == [None, None, 3.0, 7.0, 12.0]


def test_last_login_edges(spark, scratch_dir):
    txns = [transfer("T1", "U1", 100, ip="GB.1"),      # login in the same second
            transfer("T2", "U2", 110, ip="GB.1"),      # latest login has a null country
            transfer("T3", "U3", 110, ip="GB.1"),      # latest login failed
            transfer("T4", "U4", 110, ip="GB.1"),      # no earlier login
            transfer("T5", "U4", 111, ip=None),        # no login, null country
            transfer("T6", None, 111, ip="GB.1")]      # null user
    logins = [login("U1", 100, ip="DE.1"), login("U2", 100, ip="GB.2"), login("U2", 105, ip=None),
              login("U3", 100, ip="GB.2"), login("U3", 109, success=0, ip="US.1"),
              login("U4", 112, ip="GB.1"), login(None, 100, ip="GB.1")]
    src = write_source(spark, os.path.join(scratch_dir, "src"), transfers=txns, login_events=logins)
    out = {r["transaction_id"]: r for r in features.last_login_country(spark, src).collect()}
    assert out["T1"]["last_login_ip_country"] == "DE" and out["T1"]["ip_country_mismatch"]
    assert out["T2"]["last_login_ts"].endswith(":01:45") and out["T2"]["last_login_ip_country"] is None
    assert out["T2"]["ip_country_mismatch"] is True
    assert out["T3"]["last_login_ip_country"] == "US"
    assert out["T4"]["last_login_ts"] is None and out["T4"]["ip_country_mismatch"] is True
    assert out["T5"]["ip_country_mismatch"] is False
    assert out["T6"]["last_login_ts"] is None


def test_failed_login_interval_bounds(spark, scratch_dir):
    t = 100000
    logins = [login("U1", t - 43201, 0), login("U1", t - 43200, 0), login("U1", t - 1, 0),
              login("U1", t, 0), login("U1", t - 5, 1), login(None, t - 5, 0)]
    txns = [transfer("T1", "U1", t), transfer("T2", None, t)]
    src = write_source(spark, os.path.join(scratch_dir, "src"), transfers=txns, login_events=logins)
    out = by_id(features.failed_logins_prior_12h(spark, src), "failed_logins_prior_12h")
    assert out == {"T1": 2, "T2": 0}


def test_epoch_and_address_country(spark):
    df = spark.createDataFrame([("2026-01-01 06:02:45", "GB.1.2"), ("1969-12-31 23:59:59.5", "10.0.0.1"),
                                (None, "::1"), ("2026-03-25 10:03:22.580027", None)], "ts string, ip string")
    got = df.select(text_epoch("ts").alias("e"), ip_country("ip").alias("c")).collect()
    assert [r["e"] for r in got] == [1767247365, -1, None, 1774433002]
    assert [r["c"] for r in got] == ["GB", "10", "::1", None]


def test_unparseable_timestamp_fails(spark):
    df = spark.createDataFrame([("not a time",)], "ts string")
    with pytest.raises(Exception):
        df.select(text_epoch("ts")).collect()


def test_null_foreign_key_is_orphan(spark, scratch_dir):
    src = write_source(spark, os.path.join(scratch_dir, "src"),
                       app_users=[("U1",) + (None,) * 7],
                       transfers=[transfer("T1", None, 1), transfer("T2", "U1", 1), transfer("T3", "U9", 1)])
    got = {r["check"]: r["orphan_count"] for r in audit.orphan_counts(spark, src).collect()}
    assert got["transfers.user_id not in app_users"] == 2
    assert got["login_events.user_id not in app_users"] == 0


def test_birth_year_rule(spark, scratch_dir):
    users = [(f"U{i}", None, None, y, None, None, None, None)
             for i, y in enumerate([1929, 1930, 2013, 2014, None])]
    src = write_source(spark, os.path.join(scratch_dir, "src"), app_users=users)
    got = {r["check"]: r["count"] for r in audit.range_rule_counts(spark, src, as_of_year=2026).collect()}
    assert got["birth_year out of plausible range"] == 2


def test_label_and_normalisation(spark):
    df = spark.createDataFrame([("spam", "Don't - WIN £5!"), ("Spam", None), ("ham", "dont  win"),
                                (None, "a\tb\nc")], "v1 string, v2 string")
    from ledgerlens.functions.text import binary_label
    got = df.select(binary_label(F.col("v1"), "spam").alias("s"), normalize_text(F.col("v2")).alias("t"),
                    training_tokens(normalize_text(F.col("v2"))).alias("tr"),
                    scoring_tokens(normalize_text(F.col("v2"))).alias("sc")).collect()
    assert [r["s"] for r in got] == [True, False, False, False]
    assert got[0]["t"] == "dont  win £5"
    assert got[1]["t"] == "" and got[1]["tr"] == [""] and got[1]["sc"] == []
    assert got[2]["tr"] == ["dont", "", "win"] and got[2]["sc"] == ["dont", "win"]
    assert got[3]["tr"] == ["a\tb\nc"] and got[3]["sc"] == ["a", "b", "c"]


def test_lower_case_is_full_unicode(spark):
    df = spark.createDataFrame([("İSTANBUL ΟΔΟΣ",)], "v string")
    assert df.select(normalize_text(F.col("v"))).first()[0] == "İSTANBUL ΟΔΟΣ".lower()


def test_split_size_uses_double_product(spark):
    msgs = spark.range(1, 91).select(F.col("id").alias("msg_id"), F.lit(False).alias("spam"),
                                     F.lit("x").alias("text"))
    split = split_frame(msgs)
    assert split.where("split = 'train'").count() == 62
    ranks = sorted(r[0] for r in split.select("shuffle_rank").collect())
    assert ranks == list(range(1, 91))


def _toy_model(spark):
    train = spark.createDataFrame([(True, "win win now"), (False, "now ok"), (False, "win ok ok")],
                                  "spam boolean, text string")
    return nb.fit(train)


def test_word_rates_and_prior(spark):
    model = _toy_model(spark)
    rates = {r["word"]: (r["spam_prob"], r["non_spam_prob"]) for r in model.rates.collect()}
    assert model.prior == pytest.approx(1 / 3)
    assert set(rates) == {"win", "now"}
    assert rates["win"] == pytest.approx((2 / 3, 1 / 5))
    assert rates["now"] == pytest.approx((1 / 3, 1 / 5))


def test_predictions_on_toy_model(spark):
    model = _toy_model(spark)
    msgs = spark.createDataFrame([(1, "win"), (2, "win win"), (3, "now"), (4, "zzz")], "id int, text string")
    got = {r["id"]: r for r in nb.predict(model, msgs, "id").collect()}
    assert [got[i]["predicted_spam"] for i in (1, 2, 3, 4)] == [True, True, False, False]
    assert got[4]["known_tokens"] == 0


def test_equal_scores_are_spam(spark):
    train = spark.createDataFrame([(True, "a"), (False, "a")], "spam boolean, text string")
    model = nb.fit(train)
    msgs = spark.createDataFrame([(1, "a")], "id int, text string")
    assert nb.predict(model, msgs, "id").first()["predicted_spam"] is True


def test_one_class_training_fails(spark):
    train = spark.createDataFrame([(False, "a b"), (False, "c")], "spam boolean, text string")
    with pytest.raises(nb.OneClassTrainingError):
        nb.fit(train)
