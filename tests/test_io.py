"""Round trips and laws of the writers: snapshots, JSON records, tables, ingest."""

from __future__ import annotations

import json
import math
import os
import tempfile
from collections import Counter
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tests.helpers import readings
from vitalis.operators import features, ingest
from vitalis.plans import io
from vitalis.schema import READINGS_COLUMNS, READINGS_SCHEMA
from vitalis.sources import csv_files, json_lines
from vitalis.sources.tables import read_table
from vitalis.sources.warehouse import AppendOnlyTable, ReplaceableTable, string_widths


def _fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="vitalis-io-"), name)


def _multiset(rows):
    def norm(v):
        if isinstance(v, float) and math.isnan(v):
            return None
        if v == "":
            return None
        return v

    return Counter(tuple(norm(v) for v in r) for r in rows)


def test_csv_snapshot_round_trip(spark, odd):
    table = read_table(spark, odd, "vitals_history")
    path = _fresh("snap.csv")
    csv_files.write_csv_snapshot(table.limit(10), path)
    csv_files.write_csv_snapshot(table, path)
    back = csv_files.read_csv_typed(spark, path, READINGS_SCHEMA)
    assert back.columns == READINGS_COLUMNS
    assert _multiset(back.collect()) == _multiset(table.collect())


def test_csv_snapshot_is_stored_compressed(spark, scratch):
    # Made-up rows.
    df = spark.range(20_000).select("id", F.lit("a made-up name").alias("name"))
    csv_files.write_csv_snapshot(df, f"{scratch}/compressed.csv")
    stored = sum(os.path.getsize(os.path.join(scratch, "compressed.csv", f)) for f in os.listdir(f"{scratch}/compressed.csv"))
    assert stored < 20_000 * len("a made-up name") / 2
    assert spark.read.csv(f"{scratch}/compressed.csv", header=True).count() == 20_000


def test_csv_snapshot_keeps_awkward_text(spark):
    # Made-up text with commas, quotes, spaces, non-ASCII letters and a long note.
    rows = [(1, 40, "F", "HR", 1.5, 1, ' Ann, "Jo" ', "Dún Caráin ", "note " * 500)]
    cols = ["PATIENT_NUM", "AGE", "GENDER_NAME", "OBSERVATION_CODE", "OBSV_VALUE_NUMERIC", "READMISSION_FLG",
            "PATIENT_NAME", "RESIDENCE", "CONDITION"]
    df = readings(spark, rows, cols).withColumn("MEASURED_AT", F.lit(datetime(2024, 5, 6, 7, 8, 9, 123456, timezone.utc)))
    path = _fresh("snap.csv")
    csv_files.write_csv_snapshot(df, path)
    back = csv_files.read_csv_typed(spark, path, READINGS_SCHEMA).collect()[0]
    assert back["PATIENT_NAME"] == ' Ann, "Jo" ' and back["RESIDENCE"] == "Dún Caráin "
    assert back["CONDITION"] == "note " * 500
    assert back["MEASURED_AT"].replace(tzinfo=None) == datetime(2024, 5, 6, 7, 8, 9, 123456)


def test_json_records_parse_back_to_feature_rows(spark, sf001):
    table = read_table(spark, sf001, "vitals_history")
    stats = features.observation_stats(table)
    spec = features.fit_feature_spec(table, stats=stats)
    feats = features.features_internal(table, spec, True, stats)
    names = feats.columns[:-1] + spec.names
    feats = features.named_features(feats, spec)
    path = _fresh("records.jsonl")
    json_lines.write_records(json_lines.to_records(feats, "PATIENT_NUM", names), path)
    back = json_lines.read_records(spark, path, "PATIENT_NUM").collect()
    want = Counter(tuple(r) for r in feats.collect())
    got = Counter()
    for r in back:
        record = json.loads(r["record"])
        assert list(record) == names and record["PATIENT_NUM"] == r["PATIENT_NUM"]
        got[tuple(record[n] for n in names)] += 1
    assert got == want


def test_replace_keeps_only_the_second_write_and_hides_uncommitted(spark, sf001):
    inbound = read_table(spark, sf001, "vitals_inbound")
    table = ReplaceableTable(spark, _fresh("table"))
    table.replace(inbound)
    labelled = inbound.where(F.col("READMISSION_FLG").isNotNull())
    table.replace(labelled)
    assert table.read().count() == labelled.count()
    # A version folder without a commit marker stays invisible.
    unfinished = table.path + "/v-99999999T000000000000-unfinished"
    spark.range(3).write.parquet(unfinished)
    os.remove(os.path.join(unfinished, "_SUCCESS"))
    assert table.read().count() == labelled.count()


def test_table_replace_round_trips_types_nan_and_long_text(spark, odd):
    out = io.table_replace(spark, odd)
    inbound = read_table(spark, odd, "vitals_inbound").where(F.col("READMISSION_FLG").isNotNull())
    assert [(f.name, f.dataType) for f in out.schema.fields] == [(f.name, f.dataType) for f in inbound.schema.fields]

    def key(r):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert Counter(map(key, out.collect())) == Counter(map(key, inbound.collect()))
    widths = {f.name: f.metadata.get("maxLength") for f in out.schema.fields if f.metadata}
    assert widths == string_widths(inbound)


def test_new_readings_laws(spark, sf001):
    target = AppendOnlyTable(spark, _fresh("readings"))
    target.append(read_table(spark, sf001, "vitals_history"))
    before = target.read().count()
    lines = read_table(spark, sf001, "vitals_export")
    quarantine = ReplaceableTable(spark, _fresh("quarantine"))
    added = io.append_export_to_readings(spark, target, lines, quarantine).count()
    from vitalis.sources.csv_export import parse_export

    rows, _ = parse_export(lines)
    history = read_table(spark, sf001, "vitals_history")
    keys = list(ingest.READING_KEY)
    arrival_keys = rows.select(*keys).distinct()
    cond = [arrival_keys[c].eqNullSafe(history[c]) for c in keys]
    expect_new = arrival_keys.join(history.select(*keys), cond, "left_anti").count()
    assert added == expect_new
    assert target.read().count() == before + expect_new
    assert io.append_export_to_readings(spark, target, lines, quarantine).count() == 0
    assert target.read().count() == before + expect_new


def test_readings_append_layers_new_rows_beside_the_given_table(spark, sf001):
    from vitalis.sources.csv_export import parse_export

    history = read_table(spark, sf001, "vitals_history")
    rows, _ = parse_export(read_table(spark, sf001, "vitals_export"))
    keys = list(ingest.READING_KEY)
    arrivals = rows.select(*keys).distinct()
    cond = [arrivals[c].eqNullSafe(history[c]) for c in keys]
    new = arrivals.join(history.select(*keys), cond, "left_anti").count()
    out = io.readings_append(spark, sf001)
    assert out.columns == READINGS_COLUMNS
    assert out.count() == history.count() + new
