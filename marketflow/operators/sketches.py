"""Heavy hitters with bounded memory, by Spark's mergeable frequent-items sketch.

A sketch overestimates a count by at most a fixed share of all items seen, also
after merging. Tasks send only their sketches, so neither memory nor the shuffle
grows with the number of distinct messages.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(messages: DataFrame, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Messages whose count may reach ``phi`` of all, with estimates.

    Every message with count >= phi*N is reported, none below (phi-eps)*N, and
    ``estimated_count`` is within eps*N of the true count, on every run.
    ``messages`` holds one row per counted event in ``message``.
    """
    most = math.ceil(1 / (phi - eps))
    # With this many counters the sketch errs by less than eps of all items.
    counters = max(math.ceil(4 / eps), most)
    found = messages.agg(F.count("message").alias("events"),
                         F.expr(f"approx_top_k(message, {most}, {counters})").alias("top"))
    return found.select("events", F.inline("top").alias("message", "estimated_count"))\
        .filter(F.col("estimated_count") >= phi * F.col("events"))\
        .select("message", "estimated_count")
