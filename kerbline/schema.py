"""Collision record schemas for the CSV export, the JSON feed and the warehouse table.

The feed and the warehouse share their column names, and the library uses those names throughout.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def schema_from_types(**types: DataType) -> StructType:
    """Build a schema of nullable columns with the given types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def schema_from_names(names: Iterable[str], **types: DataType) -> StructType:
    """Build a schema of nullable columns, typed as strings unless overridden in ``types``."""
    return schema_from_types(**dict.fromkeys(names, StringType()) | types)


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return ``schema`` with additional nullable columns appended."""
    return StructType([*schema, *schema_from_types(**types)])


# The 29 fields of the CSV export, in column order.
EXPORT_FIELDS = (
    "crash_date",
    "crash_time",
    "borough",
    "zip_code",
    "latitude",
    "longitude",
    "location",
    "on_street_name",
    "cross_street_name",
    "off_street_name",
    "number_of_persons_injured",
    "number_of_persons_killed",
    "number_of_pedestrians_injured",
    "number_of_pedestrians_killed",
    "number_of_cyclist_injured",
    "number_of_cyclist_killed",
    "number_of_motorist_injured",
    "number_of_motorist_killed",
    "contributing_factor_vehicle_1",
    "contributing_factor_vehicle_2",
    "contributing_factor_vehicle_3",
    "contributing_factor_vehicle_4",
    "contributing_factor_vehicle_5",
    "collision_id",
    "vehicle_type_code_1",
    "vehicle_type_code_2",
    "vehicle_type_code_3",
    "vehicle_type_code_4",
    "vehicle_type_code_5",
)

# The 38 columns of the warehouse table, in order.
WAREHOUSE_SCHEMA = schema_from_types(
    collision_id=LongType(),
    crash_timestamp=TimestampNTZType(),
    crash_date=DateType(),
    crash_time=StringType(),
    year=IntegerType(),
    month=IntegerType(),
    day_of_week=IntegerType(),
    is_weekend=BooleanType(),
    time_of_day=StringType(),
    borough=StringType(),
    zip_code=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    location=StringType(),
    on_street_name=StringType(),
    cross_street_name=StringType(),
    off_street_name=StringType(),
    total_injuries=IntegerType(),
    total_fatalities=IntegerType(),
    severity_category=StringType(),
    number_of_persons_injured=IntegerType(),
    number_of_persons_killed=IntegerType(),
    number_of_pedestrians_injured=IntegerType(),
    number_of_pedestrians_killed=IntegerType(),
    number_of_cyclist_injured=IntegerType(),
    number_of_cyclist_killed=IntegerType(),
    number_of_motorist_injured=IntegerType(),
    number_of_motorist_killed=IntegerType(),
    contributing_factor_vehicle_1=StringType(),
    contributing_factor_vehicle_2=StringType(),
    contributing_factor_vehicle_3=StringType(),
    contributing_factor_vehicle_4=StringType(),
    contributing_factor_vehicle_5=StringType(),
    vehicle_type_code1=StringType(),
    vehicle_type_code2=StringType(),
    vehicle_type_code_3=StringType(),
    vehicle_type_code_4=StringType(),
    vehicle_type_code_5=StringType(),
)

POINT_COLUMNS = ("latitude", "longitude")
CORNER_COLUMNS = ("on_street_name", "cross_street_name")
STREET_COLUMNS = (*CORNER_COLUMNS, "off_street_name")

# Each group of counts starts with persons, followed by pedestrians, cyclists and motorists.
COUNT_COLUMNS = tuple(
    name for name in WAREHOUSE_SCHEMA.names if name.startswith("number_of_")
)
INJURED_COLUMNS = tuple(name for name in COUNT_COLUMNS if name.endswith("_injured"))
KILLED_COLUMNS = tuple(name for name in COUNT_COLUMNS if name.endswith("_killed"))
VULNERABLE_COUNT_COLUMNS = tuple(
    name for name in COUNT_COLUMNS if "pedestrians" in name or "cyclist" in name
)
PERSONS_COUNT_COLUMNS = PERSONS_INJURED, PERSONS_KILLED = (
    INJURED_COLUMNS[0],
    KILLED_COLUMNS[0],
)

FACTOR_COLUMNS = tuple(
    name for name in WAREHOUSE_SCHEMA.names if name.startswith("contributing_factor")
)
# The feed and the warehouse omit the last underscore in the first two vehicle column names.
VEHICLE_COLUMNS = tuple(
    name for name in WAREHOUSE_SCHEMA.names if name.startswith("vehicle_type")
)
EXPORT_VEHICLE_COLUMNS = tuple(
    name for name in EXPORT_FIELDS if name.startswith("vehicle_type")
)

# Maximum lengths, in UTF-8 bytes, of the warehouse string columns copied directly from the source.
WAREHOUSE_MAX_LENGTHS = {
    "crash_time": 10,
    "borough": 50,
    "zip_code": 10,
    **dict.fromkeys((*STREET_COLUMNS, *FACTOR_COLUMNS, *VEHICLE_COLUMNS), 255),
}

# The warehouse schema plus lineage columns for a row's delivery and run, download or source file.
WAREHOUSE_LINEAGE_SCHEMA = extend_schema(
    WAREHOUSE_SCHEMA,
    delivery_id=LongType(),
    delivered_at=TimestampNTZType(),
    run_no=IntegerType(),
    pull_id=LongType(),
    page_offset=LongType(),
    record_no=IntegerType(),
    file_id=LongType(),
    first_line_no=LongType(),
)
# Sort key that orders the deliveries of a collision from oldest to newest.
DELIVERY_ORDER = ("delivered_at", "delivery_id")
# A record's position in a paginated download.
PAGE_POSITION_COLUMNS = ("pull_id", "page_offset", "record_no")
# Keys that identify a line and a record, respectively, in the export files.
LINE_PLACE = ("file_id", "line_no")
RECORD_PLACE = ("file_id", "first_line_no")

# The export header uses spaces instead of underscores, except in COLLISION_ID.
EXPORT_HEADER = tuple(
    name.upper() if name == "collision_id" else name.upper().replace("_", " ")
    for name in EXPORT_FIELDS
)
EXPORT_TABLE_SCHEMA = schema_from_names(
    ("collision_id", *EXPORT_FIELDS),
    collision_id=LongType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
)
EXPORT_LINES_SCHEMA = schema_from_types(
    file_id=LongType(), line_no=LongType(), line_text=StringType()
)

LOCATION_SCHEMA = schema_from_names((*POINT_COLUMNS, "address"))
FEED_RECORD_SCHEMA = schema_from_names(
    (
        name
        for name in WAREHOUSE_SCHEMA.names
        if name in (*EXPORT_FIELDS, *VEHICLE_COLUMNS)
    ),
    location=LOCATION_SCHEMA,
)
FEED_TEXT_FIELDS = tuple(
    name for name in FEED_RECORD_SCHEMA.names if name != "location"
)
FEED_TABLE_SCHEMA = StructType(
    [
        *schema_from_types(delivery_id=LongType(), delivered_at=TimestampNTZType()),
        *FEED_RECORD_SCHEMA,
    ]
)
FEED_PAGES_SCHEMA = schema_from_types(
    response_id=LongType(),
    pull_id=LongType(),
    page_offset=LongType(),
    page_limit=IntegerType(),
    fetched_at=TimestampNTZType(),
    status_code=IntegerType(),
    body=StringType(),
)

SCENE_NOTES_SCHEMA = schema_from_names(
    ("note_id", "collision_id", *POINT_COLUMNS, *STREET_COLUMNS),
    note_id=LongType(),
    collision_id=LongType(),
    **dict.fromkeys(POINT_COLUMNS, DoubleType()),
)

LOAD_STATE_SCHEMA = schema_from_types(
    version_id=LongType(), saved_at=TimestampNTZType(), body=StringType()
)
