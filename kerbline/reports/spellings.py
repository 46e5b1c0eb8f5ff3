"""Cluster spelling variants of vehicle types."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.aggregates import sum_columns
from kerbline.functions.text import one_edit_patterns, tidy
from kerbline.operators.columns import melt_slots
from kerbline.operators.components import with_component
from kerbline.operators.ranking import count_by
from kerbline.operators.skew import lookup_join
from kerbline.schema import VEHICLE_COLUMNS
from kerbline.workspace import checkpoint_dataframe


def vehicle_spelling_groups(
    collisions: DataFrame, min_length: int = 5, max_length: int = 40
) -> DataFrame:
    """Map each normalised vehicle type ``spelling`` to the most frequent spelling in its group.

    Groups are connected components of spellings one edit apart. Only spellings of ``min_length``
    to ``max_length`` characters are linked: shorter ones produce false matches (``VAN`` and
    ``CAN``), and longer ones are free-text remarks rather than vehicle types.
    """
    slots = melt_slots(collisions, written=VEHICLE_COLUMNS).filter(
        F.trim("written") != ""
    )
    spellings = checkpoint_dataframe(
        count_by(slots, "written", name="mentions")
        .groupBy(tidy("written").alias("spelling"))
        .agg(*sum_columns("mentions"))
    )
    candidates = spellings.filter(F.length("spelling").between(min_length, max_length))
    members = with_component(spellings, "spelling", _one_edit_links(candidates))
    groups = members.groupBy("component").agg(
        F.min_by("spelling", F.struct(-F.col("mentions"), "spelling")).alias(
            "canonical"
        ),
        F.sum("mentions").alias("group_mentions"),
    )
    return lookup_join(members, groups, ["component"]).drop("component")


def _one_edit_links(spellings: DataFrame) -> DataFrame:
    """Build edges from each spelling to the minimum spelling for each of its edit patterns.

    This yields the same connected components as linking all pairs. Spellings that share a pattern
    differ by one character, so the alphabet size bounds each window partition.
    """
    patterns = spellings.select("spelling", F.inline(one_edit_patterns("spelling")))
    min_spelling = F.min("spelling").over(Window.partitionBy("gap", "rest"))
    return patterns.select("spelling", min_spelling.alias("least"))
