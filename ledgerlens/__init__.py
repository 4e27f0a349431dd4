"""ledgerlens: payment-risk and message-filtering analytics on Apache Spark.

The library turns raw payment exports (senders, recipients, login attempts,
transfers) into typed tables, audits them, derives point-in-time fraud
features, trains and applies a fraud model, and fits, explains and evaluates a
word-rate Naive Bayes spam filter.  Every job is a composition of DataFrame
operations, so Catalyst plans it and it runs unchanged from a laptop to a
large cluster.
"""

__all__ = ["session"]
