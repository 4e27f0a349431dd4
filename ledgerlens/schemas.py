"""Schemas of the raw exports and of the typed tables the load job stores.

Raw exports keep timestamps as zone-less text (``yyyy-MM-dd HH:mm:ss`` with an
optional fraction), read as UTC.  The typed tables add whole epoch seconds and
the other derived columns that every window and interval uses.
"""

from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in cols])


S, I, L, D, B = StringType(), IntegerType(), LongType(), DoubleType(), BooleanType()

# Raw exports, in column order.
APP_USERS = _schema(("user_id", S), ("signup_ts", S), ("residence_country", S),
                    ("birth_year", I), ("kyc_level", S), ("kyc_verified_ts", S),
                    ("signup_channel", S), ("phone_country", S))
RECIPIENTS = _schema(("recipient_id", S), ("created_ts", S), ("receive_country", S),
                     ("payout_method", S), ("account_masked", S))
LOGIN_EVENTS = _schema(("user_id", S), ("login_ts", S), ("device_id", S),
                       ("ip_address", S), ("os", S), ("login_success", I),
                       ("auth_method", S))
TRANSFERS = _schema(("transaction_id", S), ("user_id", S), ("recipient_id", S),
                    ("created_ts", S), ("send_amount", D), ("send_currency", S),
                    ("receive_amount", D), ("receive_currency", S), ("fx_rate", D),
                    ("fee_amount", D), ("payment_method", S), ("payout_method", S),
                    ("device_id", S), ("ip_address", S), ("status", S),
                    ("decline_reason", S))
FRAUD_LABELS = _schema(("transaction_id", S), ("is_fraud", I), ("label_source", S),
                       ("labelled_ts", S))
SMS_CORPUS = _schema(("msg_id", L), ("v1", S), ("v2", S), ("v3", S), ("v4", S))
SMS_INBOX = _schema(("inbox_id", L), ("received_ts", S), ("text", S))
PROBE_MESSAGES = _schema(("probe_id", I), ("text", S))
PARTNER_TRANSFERS = _schema(("transaction_id", S), ("user_id", S), ("recipient_id", S),
                            ("created_ts", S), ("send_amount", D), ("send_currency", S),
                            ("device_id", S), ("status", S))
FX_RATES = _schema(("rate_date", S), ("currency", S), ("rate_to_gbp", D))

RAW = {
    "app_users": APP_USERS,
    "recipients": RECIPIENTS,
    "login_events": LOGIN_EVENTS,
    "transfers": TRANSFERS,
    "fraud_labels": FRAUD_LABELS,
    "sms_corpus": SMS_CORPUS,
    "sms_inbox": SMS_INBOX,
    "probe_messages": PROBE_MESSAGES,
    "partner_transfers": PARTNER_TRANSFERS,
    "fx_rates": FX_RATES,
}

# Typed tables written by the load job, in column order.
USERS_COLUMNS = ["user_id", "signup_ts", "signup_epoch", "residence_country",
                 "birth_year", "kyc_level", "kyc_verified_ts", "signup_channel",
                 "phone_country"]
RECIPIENTS_COLUMNS = ["recipient_id", "created_ts", "created_epoch", "receive_country",
                      "payout_method", "account_masked"]
LOGIN_COLUMNS = ["user_id", "login_ts", "login_epoch", "device_id", "ip_address",
                 "ip_country", "os", "login_success", "auth_method"]
TRANSACTION_COLUMNS = ["transaction_id", "user_id", "recipient_id", "created_ts",
                       "created_epoch", "created_date", "created_hour", "send_amount",
                       "send_currency", "receive_amount", "receive_currency", "fx_rate",
                       "fee_amount", "payment_method", "payout_method", "device_id",
                       "ip_address", "ip_country", "status", "decline_reason"]
