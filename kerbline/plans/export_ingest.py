"""Ingest CSV export files of any size into the warehouse, with line-level reconciliation."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from kerbline.operators.curation import curate_export
from kerbline.operators.skew import lookup_join
from kerbline.plans.validated_load import RowCountMismatchError
from kerbline.schema import EXPORT_LINES_SCHEMA, LINE_PLACE, RECORD_PLACE, extend_schema
from kerbline.sinks.parquet_table import ParquetTable, warehouse_table
from kerbline.sources import export_csv
from kerbline.workspace import run_concurrently, stage_to_parquet

log = logging.getLogger(__name__)

HEADER = "header"
BLANK = "blank"
MALFORMED = "malformed"
NO_ID = "no_id"
LOADED = "loaded"
_LINE_AUDIT_SCHEMA = extend_schema(
    EXPORT_LINES_SCHEMA, first_line_no=LongType(), status=StringType()
)


@dataclass(frozen=True)
class ExportIngest:
    """Ingests files into three tables: raw ``lines``, the ``target`` warehouse and ``quarantine``.

    Files are keyed by name and records by their first line, so reruns are idempotent.
    """

    lines: ParquetTable
    target: ParquetTable
    quarantine: ParquetTable

    @classmethod
    def into(
        cls,
        spark: SparkSession,
        lines_path: str,
        target_path: str,
        quarantine_path: str,
    ) -> "ExportIngest":
        """Create an ingest job that writes to the given paths."""
        return cls(
            ParquetTable(spark, lines_path, EXPORT_LINES_SCHEMA),
            warehouse_table(spark, target_path, traced=True),
            ParquetTable(spark, quarantine_path, _LINE_AUDIT_SCHEMA),
        )

    def run(self, source_path: str) -> DataFrame:
        """Load ``source_path`` and return each line with its ``first_line_no`` and ``status``.

        A line is a ``header``, is ``blank``, or takes the status of its record: ``malformed``
        unless the record has 29 properly quoted fields, ``no_id`` if its id is missing, and
        ``loaded`` otherwise. Lines of rejected records are quarantined.
        """
        lines = stage_to_parquet(export_csv.read_lines(self.lines.spark, source_path))
        assigned_lines = export_csv.assign_lines_to_records(lines)
        reject_status = F.when(~F.col("sound"), MALFORMED).when(
            F.isnull("collision_id"), NO_ID
        )
        records = stage_to_parquet(
            export_csv.assemble_records(assigned_lines).withColumn(
                "status", reject_status
            )
        )
        rejected_records = records.filter(F.isnotnull("status")).select(
            *RECORD_PLACE, "status"
        )
        default_status = F.when(F.isnull("first_line_no"), BLANK).otherwise(LOADED)
        body_lines = lookup_join(assigned_lines, rejected_records, RECORD_PLACE, "left")
        header_lines = lines.filter(F.col("line_no") == 1).withColumn(
            "status", F.lit(HEADER)
        )
        line_audit = (
            body_lines.withColumn("status", F.coalesce("status", default_status))
            .unionByName(header_lines, allowMissingColumns=True)
            .select(_LINE_AUDIT_SCHEMA.names)
        )
        curated = curate_export(records.filter(F.isnull("status")), keep=RECORD_PLACE)
        quarantined_lines = line_audit.filter(F.col("status").isin(MALFORMED, NO_ID))
        self._check_sum(lines, line_audit)
        run_concurrently(
            self.lines.spark,
            [
                lambda: self.lines.append_absent(lines, LINE_PLACE),
                lambda: self.target.append_absent(curated, RECORD_PLACE),
                lambda: self.quarantine.append_absent(quarantined_lines, LINE_PLACE),
            ],
        )
        return line_audit

    @staticmethod
    def _check_sum(lines: DataFrame, line_audit: DataFrame) -> None:
        total = lines.count()
        status_counts = dict(line_audit.groupBy("status").count().collect())
        if sum(status_counts.values()) != total:
            raise RowCountMismatchError(
                f"Read {total} lines, but accounted for {status_counts}."
            )
        log.info("Lines by status: %s.", status_counts)
