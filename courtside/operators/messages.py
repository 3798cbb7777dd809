"""Encoding of outgoing messages."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def heartbeat_json(event_type: pd.Series, session_id: pd.Series, region: pd.Series, timestamp: pd.Series) -> pd.Series:
    """``{"event_type": ..., "session_id": ..., "region": ..., "timestamp": ...}`` per row.

    The heartbeat format is Python's ``json.dumps`` with its default
    separators and ASCII escaping (``\\uXXXX``), which Spark's ``to_json``
    does not produce; this step runs on Arrow batches.
    """

    def enc(v):
        return None if v is None or (isinstance(v, float) and pd.isna(v)) else v

    return pd.Series(
        [
            json.dumps({"event_type": enc(a), "session_id": enc(b), "region": enc(c), "timestamp": enc(d)})
            for a, b, c, d in zip(event_type, session_id, region, timestamp)
        ]
    )
