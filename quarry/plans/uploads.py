"""Ingestion of shop CSV exports stored one text line per row (``upload_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path
from quarry.sources import csv_text as csv
from quarry.sources.writers import write_tables
from quarry.tables import load

PURCHASE_UPLOAD = {
    "id": ("ID", "long"),
    "name": ("Name", "string"),
    "state": ("State", "string"),
    "purchase": ("Purchase", "double"),
    "revenue": ("Revenue", "double"),
    "member": ("Member", "bool"),
}
UPLOAD_COLUMNS = ["file_id", "line_no", "id", "name", "state", "purchase", "revenue", "member"]


def parse_uploads(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(typed rows, quarantined lines, per-file column types) of a lines table."""
    headers, data = csv.headers_and_lines(lines)
    typed = csv.typed_rows(data, headers, PURCHASE_UPLOAD)
    good = typed.filter(F.col("reason").isNull()).select(*UPLOAD_COLUMNS)
    bad = typed.filter(F.col("reason").isNotNull()).select("file_id", "line_no", "line", "reason")
    types = csv.infer_types(data, headers)
    return good, bad, types


def ingest_csv_uploads(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Typed purchase rows from uploaded CSV lines.

    Writes the rows, quarantined lines and column types to
    ``out_dir``, by default a new folder under the checkpoint root.
    The tables are overwritten as a whole, so a rerun over the same files gives the same tables.
    """
    good, bad, types = parse_uploads(load(spark, base, "upload_lines"))
    write_tables({"rows": good, "quarantine": bad, "file_types": types}, out_dir or scratch_path(spark, "csv-uploads"))
    return good


def infer_upload_types(spark: SparkSession, base: str) -> DataFrame:
    headers, data = csv.headers_and_lines(load(spark, base, "upload_lines"))
    return csv.infer_types(data, headers)
