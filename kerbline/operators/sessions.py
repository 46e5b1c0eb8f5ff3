"""Sessionization of events by inactivity gap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.ordered import (
    OrderedGroups,
    lead_measure,
    max_before,
    lag_measure,
)


def label_sessions(events: OrderedGroups, gap_minutes: int) -> DataFrame:
    """Add each event's ``session_start`` and an ``alone`` flag for single-event sessions.

    The first order column is the event time. A session continues while each event is at most
    ``gap_minutes`` after the previous one. Unlike ``session_window``, this preserves the event rows
    and lets a single key or session span multiple tasks.
    """
    event_time = F.col(events.order[0])
    gap = F.expr(f"INTERVAL {gap_minutes:d} MINUTES")
    is_start = F.coalesce(event_time - F.col("_before") > gap, F.lit(True))
    is_end = F.coalesce(F.col("_after") - event_time > gap, F.lit(True))
    windowed = events.scan(
        _before=lag_measure(event_time), _after=lead_measure(event_time)
    ).scan(_opened=max_before(F.when(is_start, event_time)))
    return windowed.rows.withColumns(
        {
            "session_start": F.when(is_start, event_time).otherwise(F.col("_opened")),
            "alone": is_start & is_end,
        }
    ).drop("_before", "_after", "_opened")
