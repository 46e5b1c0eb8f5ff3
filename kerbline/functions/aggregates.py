"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.schema import PERSONS_INJURED, PERSONS_KILLED

TOTALS = ("collisions", "injured", "killed")


def zero_if_null(column: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(column, F.lit(0))


def casualty_totals(count_alias: str = "collisions") -> list[Column]:
    """Return the ``TOTALS`` aggregates: row count, persons injured and persons killed."""
    return [
        F.count("*").alias(count_alias),
        F.sum(zero_if_null(PERSONS_INJURED)).alias("injured"),
        F.sum(zero_if_null(PERSONS_KILLED)).alias("killed"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Sum pre-aggregated columns, preserving their names."""
    return [F.sum(name).alias(name) for name in names]
