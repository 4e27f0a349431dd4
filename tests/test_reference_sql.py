"""Every job that has reference SQL beside its code must return the SQL's rows.

The SQL is written in the naive correlated form over the raw tables, so it
checks the windowed, bucketed plans independently.  Runs on the small table
copy with nulls, repeated rows and repeated keys.
"""

import importlib

import pytest

import support

MODULES = ["audit", "relations", "features", "ingest", "spam", "adhoc", "rings"]

# Result keys (None: compare as a multiset) and queries whose row order matters.
KEYS = {
    "table_row_counts": ["table_name"], "duplicate_keys": ["check", "key"],
    "null_counts": ["table_name", "column_name"], "orphan_counts": ["check"],
    "category_profiles": ["column_name", "value"], "range_rule_counts": ["check"],
    "time_order_counts": ["check"], "status_consistency_counts": ["check"],
    "join_cardinality": None, "load_users": ["user_id"], "load_recipients": ["recipient_id"],
    "load_login_events": None, "load_sms_corpus": ["msg_id"], "sms_token_counts": ["word"],
    "sms_fit_model": ["word"], "sms_shared_vocabulary": ["word"], "sms_class_prior": None,
    "sms_evaluate": None, "sms_train_test_split": ["msg_id"], "sms_predict_test": ["msg_id"],
    "sms_score_inbox": ["inbox_id"], "sms_scoring_tokens": ["msg_id", "position"],
    "sms_class_examples": ["spam", "example_rank"], "sms_explain_probes": None,
    "audit_payments": ["family", "check", "value"], "load_payments": ["table_name"],
    "spam_filter_train_evaluate": None, "sender_risk_summary": ["user_id"],
    "mule_ring_candidates": ["recipient_id", "device_id"],
    "daily_label_rates": ["created_date", "send_currency"], "spam_filter_cross_validate": ["fold"],
    "linked_accounts": ["user_id"],
}
ORDERED = {"top_velocity", "top_failed_logins", "earliest_login_checks"}


def library_function(name):
    for module in MODULES:
        mod = importlib.import_module(f"ledgerlens.plans.{module}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


NAMES = sorted(p.stem for p in support.SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, odd, name):
    df = library_function(name)(spark, odd)
    cols, rows = support.duck_rows(odd, support.reference_sql(name))
    assert df.columns == cols
    if name in ORDERED:
        got = [tuple(r) for r in df.collect()]
        assert len(got) == len(rows)
        for g, r in zip(got, rows):
            assert all(support.close(a, b) for a, b in zip(g, r)), (g, r)
        return
    support.assert_same_rows(df, cols, rows, key=KEYS.get(name, ["transaction_id"]))
