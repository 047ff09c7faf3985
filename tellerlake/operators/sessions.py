"""Event-time sessionization in which arbitrarily late events can extend or merge sessions.

Both partial and merged sessions have `session_start` and `session_end` columns, plus additive measures.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.operators.totals import add_up


def aggregate_partial_sessions(
    events: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    measures: Sequence[Column],
) -> DataFrame:
    """Aggregate events per key and tumbling window of length `gap`. Events in each group always share a session.

    This bounds the partial sessions per key regardless of event volume: 288 per day for a five-minute gap.
    """
    window_start = F.expr(
        f"unix_micros({time_col}) - pmod(unix_micros({time_col}), {gap // timedelta(microseconds=1)})"
    )
    return (
        events.groupBy(key, window_start.alias("_interval"))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            *measures,
        )
        .drop("_interval")
    )


def merge_sessions(
    pieces: DataFrame, key: str, gap: timedelta, within: Sequence[str] = ()
) -> DataFrame:
    """Merge partial or full sessions that overlap or are at most `gap` apart, grouped by `key` and `within`."""
    window = Window.partitionBy(key, *within).orderBy("session_start", "session_end")
    session_expiry = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(gap)
    new_session_start = F.when(
        session_expiry.isNull() | (F.col("session_start") > session_expiry),
        F.col("session_start"),
    )
    sessionized = pieces.withColumn("_opening", new_session_start).withColumn(
        "session_start", F.max("_opening").over(window)
    )
    return add_up(
        sessionized.drop("_opening"),
        [key, *within, "session_start"],
        greatest=["session_end"],
    )


def merge_sessions_across_days(
    sessions: DataFrame, key: str, gap: timedelta
) -> DataFrame:
    """Combine sessions already merged per `day` across day boundaries. Only sessions near midnight are shuffled.

    A partial session is assigned to the day it starts on, so a day's last one may extend up to `gap` into the next.
    """
    padded_start = F.col("session_start") - F.lit(2 * gap)
    padded_end = F.col("session_end") + F.lit(gap)
    is_within_day = F.to_date(padded_start) == F.to_date(padded_end)
    sessions = sessions.drop("day")
    return sessions.filter(is_within_day).unionByName(
        merge_sessions(sessions.filter(~is_within_day), key, gap)
    )
