"""Structured Streaming jobs: continuous ingest, scoring and feature upkeep.

Sources are file streams over a landing folder (new Parquet files of a
table); progress lives in checkpoint folders below the store, so a stopped
job resumes where it left off.  Sinks are either the exactly-once file sink
(append-only tables) or ``foreachBatch`` with an idempotent key merge, which
makes a replayed micro-batch harmless.
"""
