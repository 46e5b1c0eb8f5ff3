"""Window calculations over skewed groups that may be too large for one task.

A standard window sorts each group in a single task. Here a hot group is range-partitioned into
slices at sampled boundaries. Each slice is processed independently, and one summary row per slice
propagates results across the boundaries. Without hot groups the plan is a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from kerbline.functions.aggregates import zero_if_null
from kerbline.functions.parsing import as_column
from kerbline.operators.skew import detect_hot_keys, key_hash
from kerbline.workspace import checkpoint_dataframe

_SLICE = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be computed per slice and then merged.

    ``over`` runs twice: over the values within a slice, and over the slices' ``summarize`` results.
    ``combine`` merges the two results; the second is null for an unsliced group.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag_measure(value: Column | str) -> WindowMeasure:
    """Return a measure for the value in the group's previous row."""
    return _offset_measure(value, F.lag, F.max_by)


def lead_measure(value: Column | str) -> WindowMeasure:
    """Return a measure for the value in the group's next row."""
    return _offset_measure(value, F.lead, F.min_by)


def _offset_measure(
    value: Column | str, offset_fn: Callable, boundary_fn: Callable
) -> WindowMeasure:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    return WindowMeasure(
        F.struct(as_column(value).alias("value")),
        over=lambda column, window: offset_fn(column).over(window),
        summarize=boundary_fn,
        combine=lambda in_slice, cross_slice: F.coalesce(in_slice, cross_slice)[
            "value"
        ],
    )


def sum_before(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum over the group's preceding rows (0 if there are none)."""
    return WindowMeasure(
        as_column(value),
        over=lambda column, window: F.sum(column).over(_preceding_rows(window)),
        summarize=lambda column, _: F.sum(column),
        combine=lambda in_slice, cross_slice: zero_if_null(in_slice)
        + zero_if_null(cross_slice),
    )


def max_before(value: Column | str) -> WindowMeasure:
    """Return a measure for the maximum over the group's preceding rows (null if there are none)."""
    return WindowMeasure(
        as_column(value),
        over=lambda column, window: F.max(column).over(_preceding_rows(window)),
        summarize=lambda column, _: F.max(column),
        combine=F.greatest,
    )


def group_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum over all rows of the group."""
    return WindowMeasure(
        as_column(value),
        over=lambda column, window: F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        summarize=lambda column, _: F.sum(column),
        combine=lambda in_slice, cross_slice: F.coalesce(cross_slice, in_slice),
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``. Create with ``build_ordered_groups``.

    ``whole`` holds the groups that fit in one task; ``cut`` holds any others, with slice numbers.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    cut: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        """The rows with all measures added so far."""
        return (
            self.whole
            if self.cut is None
            else self.whole.unionByName(self.cut.drop(_SLICE))
        )

    def scan(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add one column per measure. A later scan can use them without another shuffle."""
        unsliced_df = self.whole.withColumns(
            self._columns(measures, self.keys, lambda _: F.lit(None))
        )
        if self.cut is None:
            return replace(self, whole=unsliced_df)
        columns = self._columns(
            measures, [*self.keys, _SLICE], F.col("_carried").getField
        )
        sliced_df = self._with_carries(measures).withColumns(columns).drop("_carried")
        return replace(self, whole=unsliced_df, cut=sliced_df)

    def _columns(
        self,
        measures: dict[str, WindowMeasure],
        partition_keys: Sequence[str],
        get_carry: Callable[[str], Column],
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_keys).orderBy(*self.order)
        return {
            n: m.combine(m.over(m.value, window), get_carry(n))
            for n, m in measures.items()
        }

    def _with_carries(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        sort_key = F.struct(*self.order)
        summaries = self.cut.groupBy(*self.keys, _SLICE).agg(
            *(
                m.summarize(m.value, sort_key).alias(name)
                for name, m in measures.items()
            )
        )
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry = F.struct(
            *(m.over(F.col(n), slice_window).alias(n) for n, m in measures.items())
        )
        slice_key = F.struct(*self.keys, _SLICE)
        # Safe to broadcast: one row per slice, and session config, not data size, sets their count.
        carries = checkpoint_dataframe(
            summaries.select(slice_key.alias("_key"), carry.alias("_carried"))
        )
        return self.cut.join(
            F.broadcast(carries), slice_key == F.col("_key"), "left"
        ).drop("_key")


def build_ordered_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedGroups:
    """Prepare ``df`` for window scans, sampling it to find slice boundaries for hot groups.

    The ``order`` columns sort ascending and must leave no ties within a group. The input is read
    more than once, so checkpoint it first if it comes from a shuffle.
    """
    sort_key = F.struct(key_hash(keys).alias("key_hash"), *order)
    bounds_by_hash = _sample_slice_boundaries(df, keys, sort_key)
    if not bounds_by_hash:
        return OrderedGroups(keys, order, df)
    json_bounds = [
        bound for key in sorted(bounds_by_hash) for bound in bounds_by_hash[key]
    ]
    sort_key_type = df.select(sort_key).schema[0].dataType
    bounds = F.from_json(F.lit(f"[{','.join(json_bounds)}]"), ArrayType(sort_key_type))
    is_hot = key_hash(keys).isin(*bounds_by_hash)
    sliced_df = df.filter(is_hot).withColumn(
        _SLICE, _bisect(bounds, len(json_bounds), sort_key)
    )
    return OrderedGroups(
        keys, order, df.filter(~is_hot), checkpoint_dataframe(sliced_df)
    )


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], sort_key: Column
) -> dict[int, list[str]]:
    """Map each hot key's hash to the ascending lower bounds of its slices, as JSON objects."""
    hot_keys = detect_hot_keys(
        df, keys, F.sort_array(F.collect_list(sort_key)).alias("sample")
    )
    if hot_keys is None:
        return {}
    step = F.ceil(F.size("sample") / F.col("slices"))
    bounds = F.filter("sample", lambda _, index: (index + 1) % step == 0)
    return dict(
        hot_keys.select(
            "key_hash", F.transform(bounds, lambda x: F.to_json(x))
        ).collect()
    )


def _bisect(bounds: Column, size: int, sort_key: Column) -> Column:
    """Count how many of the ``size`` sorted bounds are at most ``sort_key``, by binary search."""
    steps = F.lit([1 << bit for bit in reversed(range(size.bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda i, step: F.when(
            F.get(bounds, i + step - 1) <= sort_key, i + step
        ).otherwise(i),
    )
