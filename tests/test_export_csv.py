import itertools

import pytest

from kerbline.plans.export_ingest import ExportIngest
from kerbline.quality.repairs import recover_broken_records
from kerbline.schema import (
    EXPORT_FIELDS,
    EXPORT_HEADER,
    EXPORT_LINES_SCHEMA,
    schema_from_names,
)
from kerbline.sinks.files import write_csv
from kerbline.sources import export_csv
from tests.helpers import make_df_from_columns, make_df, values

HEADER_LINE = ",".join(EXPORT_HEADER)
# Synthetic record with an embedded newline in its address.
MULTILINE_RECORD = (
    '03/04/2021,4:05,NORTH,00447,1.5,2.5,"(1.5, 2.5)", A\\B ,,"CAR PARK',
    'level ""3""",2,0,0,0,1,0,1,0,Glare,,,,,17,Van,Cycle,,,',
)


def lines(spark, *texts):
    numbered_lines = enumerate([HEADER_LINE, *texts], 1)
    rows = (
        {"file_id": 1, "line_no": n, "line_text": text} for n, text in numbered_lines
    )
    return make_df(spark, rows, EXPORT_LINES_SCHEMA)


def generate_all_strings(alphabet, max_length):
    lengths = range(1, max_length + 1)
    return [
        "".join(chars)
        for length in lengths
        for chars in itertools.product(alphabet, repeat=length)
    ]


def reference_split_csv_line(line):
    """Split a CSV line into fields, or return None if text follows a closing quote."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.strip('"')
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return fields


@pytest.mark.parametrize(
    ("alphabet", "longest"), [('é," \\', 6), ('#,"\r\0', 5), ('\ufeff,"\uffff', 5)]
)
def test_parser_matches_reference_for_all_short_lines(spark, alphabet, longest):
    texts = generate_all_strings(alphabet, longest)
    actual = values(
        export_csv.parse_lines(lines(spark, *texts)), "line_no", *EXPORT_FIELDS[:7]
    )
    for text, row in zip(texts, actual, strict=True):
        if (fields := reference_split_csv_line(text)) is not None:
            assert list(row[1:]) == [
                field or None for field in (fields + [""] * 7)[:7]
            ], repr(text)


def test_only_lines_with_29_fields_are_well_formed(spark):
    texts = ["," * 27, "," * 28, "", "," * 29, '"a,b"' + "," * 28, "," * 28 + '"']
    actual = values(
        export_csv.parse_lines(lines(spark, *texts)), "line_no", "malformed"
    )
    assert actual == [(2, True), (3, False), (5, True), (6, False), (7, False)]


def test_very_long_lines_do_not_truncate_field_values(spark):
    long_value = "a,\n" * 30_000
    parsed_df = export_csv.parse_lines(
        lines(spark, "x," * 30_000, "," * 28 + f'"{long_value}"')
    )
    assert values(parsed_df, "malformed", EXPORT_FIELDS[-1]) == [
        (False, long_value),
        (True, "x"),
    ]


def test_lines_between_stray_quotes_are_excluded_from_fields(spark):
    records_df = export_csv.repair_records(
        lines(spark, 'a,12" pipe', "b", 'c,6" pipe', "d")
    )
    assert values(records_df, "line_count", "crash_time") == [
        (1, None),
        (3, '12" pipe'),
    ]


def test_repair_merges_multiline_records_and_handles_unclosed_quote(spark):
    texts = [
        MULTILINE_RECORD[0],
        "",
        MULTILINE_RECORD[1],
        "",
        "plain",
        'open,"never closed',
        "x",
        "y",
    ]
    records_df = export_csv.repair_records(lines(spark, *texts))
    assert values(
        records_df, "first_line_no", "line_count", "crash_date", "off_street_name"
    ) == [
        (2, 3, "03/04/2021", 'CAR PARK\n\nlevel "3"'),
        (6, 1, "plain", None),
        (7, 3, "open", None),
    ]


def test_lines_between_distant_truncated_lines_are_reported_as_unparsed(spark):
    intervening_lines = ["a,b"] * 500 + ['a,"(1.5, 2.5)"'] * 500
    for texts in (intervening_lines, intervening_lines[:500]):
        assigned_df = export_csv.assign_lines_to_records(
            lines(spark, 'x,"cut', *texts, 'y,"cut again', "z")
        )
        records = values(
            export_csv.assemble_records(assigned_df), "line_count", "crash_time"
        )
        assert records == [(1, None), (len(texts) + 2, "cut")]
        assert values(export_csv.find_unparsed_lines(assigned_df), "line_no") == list(
            range(3, len(texts) + 4)
        )


def test_line_numbers_are_preserved_across_partitions(spark, tmp_path):
    texts = [f"é{n}" * (n % 4) for n in range(1, 600)]
    line_endings = itertools.cycle(["\r", "\r\n", "\n", "\n"])
    (tmp_path / "17.csv").write_bytes(
        "".join(map("".join, zip(texts, line_endings))).encode()
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        actual = values(export_csv.read_lines(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert actual == [(17, n, text) for n, text in enumerate(texts, 1)]


def test_ingest_audits_every_line_and_is_idempotent(spark, tmp_path):
    texts = [
        HEADER_LINE,
        *MULTILINE_RECORD,
        "",
        "," * 28,
        "," * 23 + "word,,,,,",
        '"a"b' + "," * 28,
        "short",
    ]
    (tmp_path / "1.csv").write_text(
        "\n".join([*texts, 'open,"never closed', ""]) + "\n"
    )
    job = ExportIngest.into(
        spark, *(str(tmp_path / name) for name in ("lines", "table", "held"))
    )
    for _ in range(2):
        audit_df = job.run(str(tmp_path / "1.csv"))
    assert [
        row[1:] for row in values(audit_df, "line_no", "first_line_no", "status")
    ] == [
        (None, "header"),
        *[(2, "loaded")] * 2,
        (None, "blank"),
        (5, "no_id"),
        (6, "loaded"),
        *((n, "malformed") for n in (7, 8, 9, 9)),
    ]
    target_rows = values(job.target.read(), "collision_id", "off_street_name")
    assert target_rows == [(None, None), (17, 'CAR PARK\nlevel "3"')]
    assert values(job.quarantine.read(), "line_no") == [5, 7, 8, 9, 10]
    assert job.lines.read().count() == 10


def test_continuation_line_of_split_record_is_realigned(spark):
    parsed_df = export_csv.parse_lines(
        lines(spark, *MULTILINE_RECORD, "pending,4:05,,,,,,,,,0,0,0,0,0,0,0,0")
    )
    columns = ("collision_id", "number_of_persons_injured", "vehicle_type_code_2")
    assert values(recover_broken_records(parsed_df), *columns) == [(17, 2, "Cycle")]


def test_read_export_preserves_raw_strings_and_supports_multiline(spark, tmp_path):
    (tmp_path / "export.csv").write_text("\n".join([HEADER_LINE, *MULTILINE_RECORD]))
    assert export_csv.read_export(spark, str(tmp_path)).count() == 2
    multiline_df = export_csv.read_export(spark, str(tmp_path), multiline=True)
    columns = ("crash_time", "zip_code", "on_street_name", "collision_id")
    assert values(multiline_df, *columns) == [("4:05", "00447", " A\\B ", "17")]


def test_published_csv_round_trips(spark, tmp_path):
    texts = [
        *generate_all_strings('é," \\\n\r\t#\0', 4),
        "007",
        "null",
        "\ufeffx",
        "x" * 100_000,
    ]
    input_df = make_df_from_columns(
        spark, a=[*texts, "", None], b=[*reversed(texts), None, None]
    )
    for _ in range(2):
        write_csv(input_df, str(tmp_path / "csv"))
    result_df = export_csv.read_published_csv(
        spark, str(tmp_path / "csv"), schema_from_names("ab")
    )
    assert values(result_df) == [(None, None)] * 2 + sorted(zip(texts, reversed(texts)))
