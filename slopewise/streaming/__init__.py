"""Structured Streaming jobs: feed ingest, scoring, error monitoring and online training.

Each job reads a folder of Parquet files as a stream with a declared schema,
checkpoints its progress (and state) under a given checkpoint location, and
writes to an output table, so it can be stopped and restarted at any point
without losing or repeating rows.  ``run_to_end`` drives a query over
everything currently in its source (``availableNow``) and waits for it.
"""

from slopewise.streaming.ingest import ingest_listings, score_listings
from slopewise.streaming.monitor import daily_rmse
from slopewise.streaming.online import online_sgd, score_examples
from slopewise.streaming.runner import run_to_end, use_rocksdb_state

__all__ = [
    "ingest_listings",
    "score_listings",
    "daily_rmse",
    "online_sgd",
    "score_examples",
    "run_to_end",
    "use_rocksdb_state",
]
