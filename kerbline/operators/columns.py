"""Operators that cast, rename and reshape columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.functions.parsing import parse_coordinate, parse_count, parse_id

_PARSERS = {"int": parse_count, "bigint": parse_id, "double": parse_coordinate}


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, data_type in df.dtypes if data_type == "string"]


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse string columns as ``int``, ``bigint`` or ``double``. Invalid values become null.

    Missing and non-string columns are skipped.
    """
    return df.withColumns(
        {
            name: _PARSERS[types[name]](name)
            for name in text_columns(df)
            if name in types
        }
    )


def with_pushdown_barrier(
    df: DataFrame, name: str, value: Column | None = None
) -> DataFrame:
    """Set column ``name`` to ``value`` (by default itself) and block predicate pushdown on it.

    Catalyst pushes a filter below its input projection by copying the expression, which doubles
    the cost of parsing. It cannot push the filter below a generator, so the value is reused.
    """
    return df.withColumn(name, F.explode(F.array(name if value is None else value)))


def conform_to_schema(
    df: DataFrame, schema: StructType, fill_missing: bool = True
) -> DataFrame:
    """Select the columns of ``schema`` in order.

    Missing columns are added as nulls if ``fill_missing`` is true, and omitted otherwise.
    """
    existing_columns = set(df.columns)
    if not fill_missing:
        return df.select([name for name in schema.names if name in existing_columns])
    null_columns = {
        f.name: F.lit(None).cast(f.dataType)
        for f in schema
        if f.name not in existing_columns
    }
    return df.withColumns(null_columns).select(schema.names)


def sanitize_names(df: DataFrame) -> DataFrame:
    """Replace spaces in column names with underscores, since catalogs reject spaces."""
    return df.toDF(*(name.replace(" ", "_") for name in df.columns))


def serialize_nested(df: DataFrame, column: str) -> DataFrame:
    """Serialize a struct or map column to compact JSON, unless it is missing or already a string."""
    if column not in df.columns or column in text_columns(df):
        return df
    return df.withColumn(column, F.to_json(column, {"ignoreNullFields": "true"}))


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def melt_slots(
    df: DataFrame, keep: Sequence[str] = (), **slots: Sequence[str]
) -> DataFrame:
    """Unpivot column groups into one row per 1-based ``slot`` index, in a single scan.

    Each keyword maps an output column to its source columns, as in
    ``melt_slots(df, factor=FACTOR_COLUMNS, vehicle_type=VEHICLE_COLUMNS)``. Nulls are preserved.
    """
    columns_by_slot = list(zip(*slots.values(), strict=True))
    values = [
        value
        for slot, names in enumerate(columns_by_slot, 1)
        for value in (F.lit(slot), *names)
    ]
    return df.select(
        *keep, F.stack(F.lit(len(columns_by_slot)), *values).alias("slot", *slots)
    )
