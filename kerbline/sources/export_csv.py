"""Readers for the CSV export, as files or as a table of physical lines.

All fields are read by position as strings. Schema inference would require a second pass, and would
turn the postal code ``00447`` into a number and the time ``4:05`` into a timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.operators.ordered import max_before, build_ordered_groups, sum_before
from kerbline.operators.skew import lookup_join
from kerbline.schema import (
    EXPORT_FIELDS,
    EXPORT_LINES_SCHEMA,
    RECORD_PLACE,
    schema_from_names,
)
from kerbline.workspace import stage_to_parquet

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    # Without this option, the parser drops a NUL character next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_UNCLOSED_FIELD_PATTERN}"?+)?+[^,]*+'
_VALID_FIELD_PATTERN = rf'(?:{_UNCLOSED_FIELD_PATTERN}"|[^",]*+)'
_VALID_QUOTING_PATTERN = rf"^(?:{_VALID_FIELD_PATTERN},)*+(?:{_VALID_FIELD_PATTERN}|{_UNCLOSED_FIELD_PATTERN})\z"
_PARSER_MAX_FIELDS = 20_000


def read_export(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read export files with headers into 29 string fields, as parsed by ``parse_lines``.

    With ``multiline``, line breaks inside quoted fields are preserved, as in
    ``repair_records``.
    """
    lines_df = read_lines(spark, path)
    return repair_records(lines_df) if multiline else parse_lines(lines_df)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as ``file_id``, 1-based ``line_no`` and ``line_text``, split on LF, CRLF or CR.

    The file ID is the number in a name such as ``17.csv``, or otherwise a hash of the name. Large
    files are read as parallel input splits; only the per-split line counts are shuffled.
    """
    file_name = F.col("_metadata.file_name")
    file_number = F.regexp_extract(file_name, r"^(0|-?[1-9][0-9]*)\.csv\z", 1).try_cast(
        "bigint"
    )
    split_keys = ["file_id", "part_start"]
    raw_df = stage_to_parquet(
        spark.read.text(path).select(
            F.coalesce(file_number, F.xxhash64(file_name)).alias("file_id"),
            F.col("_metadata.file_block_start").alias("part_start"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
    )
    splits_df = raw_df.groupBy(split_keys).agg(
        F.max("position").alias("last"), F.count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("part_start")
    )
    offsets_df = splits_df.select(
        *split_keys, (cumulative_lines - F.col("last")).alias("shift")
    )
    joined_df = lookup_join(raw_df, offsets_df, split_keys)
    return joined_df.withColumn("line_no", F.expr("position + shift")).select(
        EXPORT_LINES_SCHEMA.names
    )


def read_published_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a directory written by ``write_csv``. Empty strings are read as null."""
    options = {**CSV_DIALECT, "header": True, "multiLine": True, "lineSep": "\n"}
    return spark.read.schema(schema).options(**options).csv(path)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line independently into 29 fields, skipping headers and empty lines.

    Empty and missing fields are null and extra ones are ignored. ``malformed`` flags lines that
    do not have exactly 29 fields. A field with text after its closing quote keeps both quotes.
    """
    data_lines_df = lines_df.filter((F.col("line_no") > 1) & (F.col("line_text") != ""))
    return _split_fields(data_lines_df, "line_text", keep=["file_id", "line_no"])


def repair_records(lines_df: DataFrame) -> DataFrame:
    """Parse records into 29 fields, reassembling those split by quoted line breaks."""
    return assemble_records(assign_lines_to_records(lines_df)).drop("sound")


def assign_lines_to_records(lines_df: DataFrame) -> DataFrame:
    """Tag each non-header line with its record's ``first_line_no`` and ``line_count``.

    A line starts a record if the preceding lines in its file contain an even number of quotes.
    Empty lines between records are left unassigned. A record is ``well_quoted`` if its quotes only
    enclose whole fields.
    """
    line_no = F.col("line_no")
    line = F.col("line_text")
    quote_parity = (
        F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    ) % 2
    starts_record = F.col("odd_before") % 2 == 0
    scanned_groups = (
        build_ordered_groups(lines_df.filter(line_no > 1), ["file_id"], ["line_no"])
        .scan(odd_before=sum_before(quote_parity))
        .scan(start=max_before(F.when(starts_record, line_no)))
    )
    first_line_no = F.when(~starts_record, F.col("start")).when(line != "", line_no)
    standalone_line = F.when(starts_record, line).otherwise(F.concat(F.lit('"'), line))
    assigned_df = stage_to_parquet(
        scanned_groups.rows.select(
            *EXPORT_LINES_SCHEMA.names,
            first_line_no.alias("first_line_no"),
            quote_parity.alias("odd"),
            standalone_line.rlike(_VALID_QUOTING_PATTERN).alias("proper"),
        )
    )
    multiline_stats_df = (
        assigned_df.filter((F.col("odd") == 1) | (line_no != F.col("first_line_no")))
        .groupBy(*RECORD_PLACE)
        .agg(
            F.count("*").cast("int").alias("line_count"),
            (F.bool_and("proper") & (F.sum("odd") % 2 == 0)).alias("well_quoted"),
        )
    )
    return lookup_join(assigned_df, multiline_stats_df, RECORD_PLACE, "left").select(
        *EXPORT_LINES_SCHEMA.names,
        "first_line_no",
        F.coalesce("line_count", F.lit(1)).alias("line_count"),
        F.coalesce("well_quoted", "proper").alias("well_quoted"),
    )


def assemble_records(assigned_df: DataFrame) -> DataFrame:
    """Assemble the output of ``assign_lines_to_records`` into records of 29 fields.

    ``sound`` flags records with valid quoting and exactly 29 fields. An unbalanced quote can extend
    a record to the end of the file, taking in unrelated lines. A record with invalid quoting is
    therefore parsed from its first line only; ``find_unparsed_lines`` returns the remaining lines.
    """
    passthrough_cols = [*RECORD_PLACE, "line_count", "well_quoted"]
    is_valid_multiline = F.col("well_quoted") & (F.col("line_count") > 1)
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    multiline_df = (
        assigned_df.filter(is_valid_multiline)
        .groupBy(passthrough_cols)
        .agg(F.array_join(sorted_lines["line_text"], "\n"))
    )
    single_line_df = assigned_df.filter(
        ~is_valid_multiline & (F.col("line_no") == F.col("first_line_no"))
    )
    records_df = _split_fields(
        single_line_df.select(*passthrough_cols, "line_text").union(multiline_df),
        "line_text",
        passthrough_cols,
    )
    is_valid = F.col("well_quoted") & ~F.col("malformed")
    return records_df.withColumn("sound", is_valid).drop("well_quoted", "malformed")


def find_unparsed_lines(assigned_df: DataFrame) -> DataFrame:
    """Return the lines from ``assign_lines_to_records`` that ``assemble_records`` leaves unparsed."""
    is_unparsed = ~F.col("well_quoted") & (F.col("line_no") != F.col("first_line_no"))
    return assigned_df.filter(is_unparsed).select(
        *EXPORT_LINES_SCHEMA.names, "first_line_no"
    )


def _split_fields(
    records_df: DataFrame, text_col: str, keep: Sequence[str]
) -> DataFrame:
    fields = F.from_csv(
        _sanitize_csv_line(F.col(text_col)),
        schema_from_names((*EXPORT_FIELDS, "bad_line")).toDDL(),
        {**CSV_DIALECT, "columnNameOfCorruptRecord": "bad_line"},
    )
    parsed_df = records_df.select(*keep, F.inline(F.array(fields)))
    return parsed_df.withColumn("malformed", F.isnotnull("bad_line")).drop("bad_line")


def _sanitize_csv_line(line: Column) -> Column:
    """Quote every field if ``from_csv`` could misparse the line; otherwise return it unchanged.

    The parser fails on too many extra fields, treats a trailing opening quote as literal text, drops
    a leading U+FEFF and stops at U+FFFF. One extra field is kept so the line is still flagged.
    """
    needs_sanitizing = (
        (F.octet_length(line) > _PARSER_MAX_FIELDS)
        | line.endswith('"')
        | line.startswith("\ufeff")
        | line.contains("\uffff")
    )

    def quote_field(field: Column) -> Column:
        return (
            F.when(
                field.rlike(rf"^{_UNCLOSED_FIELD_PATTERN}\z"),
                F.concat(field, F.lit('"')),
            )
            .when(field.startswith('"'), field)
            .otherwise(F.format_string('"%s"', F.regexp_replace(field, '"', '""')))
        )

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    sanitized_line = F.array_join(
        F.transform(F.slice(fields, 1, len(EXPORT_FIELDS) + 1), quote_field), ","
    )
    return F.when(needs_sanitizing, sanitized_line).otherwise(line)
