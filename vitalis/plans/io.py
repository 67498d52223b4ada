"""Runnable input and output jobs over a tables directory.

Jobs that write put their output under the session's workspace (see
`vitalis.workspace`) and return what they wrote, read back, so the result
shows what a later reader would see.
"""

from __future__ import annotations

import secrets
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.operators import features, ingest, predictions, quality, release, waiting
from vitalis.schema import READINGS_SCHEMA
from vitalis.sources import csv_export, csv_files, json_lines
from vitalis.sources.tables import read_table, table_path
from vitalis.sources.warehouse import AppendOnlyTable, CommittedAppends, ReplaceableTable, string_widths, with_declared_widths
from vitalis.workspace import job_dir, new_run_dir, tables_tag

#: The session's setting that holds the secret behind the pseudonyms of extracts.
SECRET_CONF = "vitalis.release.secret"


def reading_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the readings that cannot feed any statistic, with the reason,
    to the quarantine table and return its contents."""
    rows = quality.reading_quarantine(read_table(spark, tables_dir, "vitals_history"))
    table = ReplaceableTable(spark, job_dir(spark, "quarantine", tables_tag(tables_dir), "readings"))
    table.replace(rows)
    return table.read()


def publish_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the results table with each patient's current prediction."""
    current = predictions.current_predictions(read_table(spark, tables_dir, "readmission_scores"))
    table = ReplaceableTable(spark, job_dir(spark, "results", tables_tag(tables_dir), "current_predictions"))
    table.replace(current)
    return table.read()


def table_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace one table twice (all scoring readings, then the labelled ones)
    and return what remains: exactly the second write."""
    inbound = read_table(spark, tables_dir, "vitals_inbound")
    table = ReplaceableTable(spark, job_dir(spark, "warehouse", tables_tag(tables_dir), "inbound_copy"))
    for frame in (inbound, inbound.where(F.col("READMISSION_FLG").isNotNull())):
        table.replace(with_declared_widths(frame, string_widths(frame)))
    return table.read()


def json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the training feature matrix as one JSON record per line and
    return the records read back with their key."""
    feats, spec = features.labelled_feature_rows(read_table(spark, tables_dir, "vitals_history"))
    rows = features.named_features(feats, spec)
    path = job_dir(spark, "exports", tables_tag(tables_dir), "patient_features.jsonl")
    records = json_lines.to_records(rows, "PATIENT_NUM", feats.columns[:-1] + spec.names)
    json_lines.write_records(records, path)
    return json_lines.read_records(spark, path, "PATIENT_NUM")


def csv_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot the training readings as headered CSV (replacing an earlier
    snapshot) and read the snapshot back typed."""
    path = job_dir(spark, "snapshots", tables_tag(tables_dir), "vitals_history.csv")
    csv_files.write_csv_snapshot(read_table(spark, tables_dir, "vitals_history"), path)
    return csv_files.read_csv_typed(spark, path, READINGS_SCHEMA)


def _export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vitals_export")


def csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the raw export files into typed readings. The ingest table keeps
    them in its partition `ok`, and malformed lines in one for each reason."""
    table = ReplaceableTable(spark, job_dir(spark, "ingest", tables_tag(tables_dir), "parsed_lines"))
    return csv_export.typed_rows(_store_parsed(table, _export_lines(spark, tables_dir)))


def _store_parsed(table: ReplaceableTable, lines: DataFrame) -> DataFrame:
    """Parse export lines once, into `table`, and return what it holds."""
    parsed = csv_export.parse_lines(lines)
    folder = table.replace(parsed, partition_by=["status"])
    # Without any line there is no partition to tell the columns from.
    return table.spark.read.schema(parsed.schema).parquet(folder)


def export_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: header layout and line, blank, malformed, repeated
    and returned-row counts."""
    return csv_export.export_file_audit(_export_lines(spark, tables_dir))


def ingest_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export lines that ingest sets aside, by file and reason."""
    return csv_export.quarantine_report(_export_lines(spark, tables_dir))


def append_export_to_readings(
    spark: SparkSession, target: AppendOnlyTable, lines: DataFrame, ingested: ReplaceableTable
) -> DataFrame:
    """Parse export lines into the `ingested` table and append the readings
    that the target lacks.

    Returns the rows appended. Safe to re-run: rows already appended are
    recognised by their reading key and skipped.
    """
    rows = csv_export.typed_rows(_store_parsed(ingested, lines))
    fresh = ingest.new_readings(target.read(), rows, ["file_name", "line_no"], datetime.now(timezone.utc))
    # Materialise before appending: the anti-join reads the target it grows.
    staged = ReplaceableTable(spark, target.path + "_staging")
    staged.replace(fresh)
    added = staged.read()
    target.append(added)
    return added


def readings_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge readings parsed from the export files into the training
    readings, adding only new readings; returns the table after. The given
    table is the read-only base; new rows go to this run's append folder."""
    run = new_run_dir(spark, "readings_append", tables_tag(tables_dir))
    target = AppendOnlyTable(spark, f"{run}/appended_readings", base=[table_path(tables_dir, "vitals_history")])
    append_export_to_readings(
        spark, target, _export_lines(spark, tables_dir), ReplaceableTable(spark, f"{run}/parsed_lines")
    )
    return target.read()


def settle_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the readings of patients whose outcome has become known to the
    training readings; returns the rows added. The given table is the read-only
    base; new rows go to this run's folder."""
    run = new_run_dir(spark, "settle_outcomes", tables_tag(tables_dir))
    target = CommittedAppends(spark, f"{run}/settled_readings", base=[table_path(tables_dir, "vitals_history")])
    return waiting.settle_outcomes(read_table(spark, tables_dir, "vitals_inbound"), target)


def research_extract(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Write all readings, of labelled and waiting patients alike, as an extract
    for research, and return it.

    Extracts made with the same secret (`vitalis.release.secret`) agree. Without
    one a random secret is used and forgotten, so nobody can link the extract
    to patients or to another extract."""
    readings = read_table(spark, tables_dir, "vitals_history").unionByName(read_table(spark, tables_dir, "vitals_inbound"))
    table = ReplaceableTable(spark, job_dir(spark, "release", tables_tag(tables_dir), "research_extract"))
    table.replace(release.research_extract(readings, spark.conf.get(SECRET_CONF, None) or secrets.token_hex(32), k))
    return table.read()
