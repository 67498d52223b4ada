"""CSV export parsing against a plain-Python reading of the same lines."""

from __future__ import annotations

import csv
import re
from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from vitalis.sources import csv_export
from vitalis.sources.tables import read_table

TOKENS = set(csv_export.MISSING_TOKENS)
INTEGER = re.compile(r"^[+-]?[0-9]+$")
DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
TIMESTAMP = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
TYPES = dict(csv_export.EXPORT_COLUMNS)


def _value(text, kind):
    if text is None or text in TOKENS:
        return None
    if kind == "string":
        return text
    if kind in ("bigint", "int"):
        t = text.strip(" ")
        if not INTEGER.match(t):
            return None
        v = int(t)
        limit = 2**63 if kind == "bigint" else 2**31
        return v if -limit <= v < limit else None
    if kind == "double":
        t = text.strip(" ")
        return float(t) if DECIMAL.match(t) else None
    if not TIMESTAMP.match(text):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return None


def brute_force(lines):
    """(rows, bad) parsed line by line in Python."""
    files = {}
    for f, n, line in lines:
        files.setdefault(f, {})[n] = line
    rows, bad = [], []
    for f, body in files.items():
        header_text = body[1].lstrip("﻿").removesuffix("\r")
        header = next(csv.reader([header_text]))
        for n in sorted(body):
            if n == 1:
                continue
            text = body[n].removesuffix("\r")
            if text == "":
                continue
            fields = next(csv.reader([text]))
            if len(fields) != len(header):
                bad.append((f, n))
                continue
            named = dict(zip(header, fields))
            rows.append((f, n) + tuple(_value(named.get(c), k) for c, k in csv_export.EXPORT_COLUMNS))
    return rows, bad


def _norm(row):
    return tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in row)


def _check(spark, df):
    got_rows, got_bad = csv_export.parse_export(df)
    want_rows, want_bad = brute_force([tuple(r) for r in df.collect()])
    got = sorted((_norm(tuple(r)) for r in got_rows.collect()), key=repr)
    assert got == sorted((_norm(r) for r in want_rows), key=repr)
    assert sorted((r[0], r[1]) for r in got_bad.collect()) == sorted(want_bad)


def test_export_parses_like_python_csv(spark, sf001):
    _check(spark, read_table(spark, sf001, "vitals_export"))


def test_odd_lines(spark):
    # Made-up export lines: byte-order mark, carriage returns, quoting,
    # missing-value tokens, junk numbers, bad dates and wrong widths.
    header = "﻿OBSERVATION_CODE,PATIENT_NUM,OBSV_VALUE_NUMERIC,MEASURED_AT,NOTE\r"
    body = [
        'HR,1,72,2024-01-02 03:04:05,"a, ""quoted"" note"\r',
        "HR,2, 72 ,2024-01-02 03:04:05,plain\r",
        "HR,3,72 bpm,2024-13-45 03:04:05,x\r",
        'HR,4,"1,200",2024-02-30 00:00:00,x\r',
        "HR,5,7.2e+01,not a date,N/A\r",
        "\r",
        "HR,6,NA,2024-01-02 03:04:05\r",
        "HR,7,NaN,2024-01-02 03:04:05,x,extra\r",
        ",,,,\r",
        "None,<NA>,-NaN,#N/A,nan\r",
    ]
    lines = [("odd.csv", 1, header)] + [("odd.csv", i + 2, t) for i, t in enumerate(body)]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    _check(spark, df)
    rows = {r["line_no"]: r for r in csv_export.parse_export(df)[0].collect()}
    assert rows[2]["CONDITION"] is None and rows[2]["OBSV_VALUE_NUMERIC"] == 72.0
    assert rows[3]["OBSV_VALUE_NUMERIC"] == 72.0
    assert rows[4]["OBSV_VALUE_NUMERIC"] is None and rows[4]["MEASURED_AT"] is None
    assert rows[6]["OBSV_VALUE_NUMERIC"] == 72.0 and rows[6]["MEASURED_AT"] is None
    assert set(rows) == {2, 3, 4, 5, 6, 10, 11}


def test_audit_law(spark, sf001):
    audit = csv_export.export_file_audit(read_table(spark, sf001, "vitals_export")).collect()
    assert audit
    for r in audit:
        assert r["n_lines"] == 1 + r["n_blank"] + r["n_bad_width"] + r["n_rows"]
        assert r["header_columns"][0] == "PATIENT_NUM" or "PATIENT_NUM" in r["header_columns"]


def brute_force_audit(lines):
    files = {}
    for f, n, line in lines:
        files.setdefault(f, {})[n] = line
    rows, bad = brute_force(lines)
    out = {}
    for f, body in files.items():
        header = next(csv.reader([body[1].lstrip("﻿").removesuffix("\r")]))
        blank = sum(1 for n, t in body.items() if n > 1 and t.removesuffix("\r") == "")
        texts = [t for t in body.values() if t.removesuffix("\r") != ""]
        mine = [r for r in rows if r[0] == f]
        value_at = 2 + [c for c, _ in csv_export.EXPORT_COLUMNS].index("OBSV_VALUE_NUMERIC")
        out[f] = (
            len(body), header, blank, sum(1 for b in bad if b[0] == f), len(mine),
            len(texts) - len(set(texts)), sum(1 for r in mine if r[value_at] is None),
        )
    return out


def test_audit_matches_brute_force(spark, sf001, odd):
    for tables in (sf001, odd):
        lines = read_table(spark, tables, "vitals_export")
        got = {r[0]: tuple(r[1:]) for r in csv_export.export_file_audit(lines).collect()}
        got = {k: (v[0], list(v[1]), *v[2:]) for k, v in got.items()}
        want = {k: (v[0], v[1], *v[2:]) for k, v in brute_force_audit([tuple(r) for r in lines.collect()]).items()}
        assert got == want


text = st.text(
    alphabet=st.sampled_from(list('ab ,"Zéø水-') + ["\t"]), min_size=0, max_size=12
).filter(lambda t: t not in TOKENS)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(text, text, text), min_size=1, max_size=15).map(lambda rows: rows + [("", "", "")]))
def test_text_fields_round_trip_through_csv(spark, rows):
    import io

    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\n")
    writer.writerow(["PATIENT_NAME", "RESIDENCE", "CONDITION"])
    writer.writerows(rows)
    lines = [("f.csv", i + 1, t) for i, t in enumerate(buf.getvalue().split("\n")[:-1])]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    parsed, bad = csv_export.parse_export(df)
    got = sorted((r["line_no"], r["PATIENT_NAME"], r["RESIDENCE"], r["CONDITION"]) for r in parsed.collect())

    def expect(v):
        return None if v == "" else v

    want = [(i + 2, *(expect(v) for v in row)) for i, row in enumerate(rows)]
    assert bad.count() == 0
    assert got == want


def test_quotes_inside_plain_fields_and_very_long_quoted_fields(spark):
    lines = ['1,F,5 ft 10" tall', '"' + '""' * 100_000 + '",x', ',"a,b",,', '"open,x']
    rows = spark.createDataFrame([(k, line) for k, line in enumerate(lines)], "k int, line string")
    fields = {r.k: r.f for r in rows.select("k", csv_export.split_fields(F.col("line")).alias("f")).collect()}
    assert fields[0] == ["1", "F", '5 ft 10" tall'] and [len(f) for f in fields[1]] == [200_002, 1]
    assert fields[2] == ["", '"a,b"', "", ""] and fields[3] == ['"open', "x"]


def test_quarantine_report_lists_every_line_that_the_audit_counts(spark, sf001):
    # Made-up export lines: one short, two long, one blank, and a file without a header.
    lines = spark.createDataFrame(
        [("a", 1, "PATIENT_NUM,AGE"), ("a", 2, "1"), ("a", 3, "1,2,3"), ("a", 4, "1,2"), ("a", 5, ""), ("a", 6, "1,2,3"), ("b", 2, "1")],
        "file_name string, line_no int, line string",
    )
    got = sorted(tuple(r) for r in csv_export.quarantine_report(lines).collect())
    assert got == [("a", "too_few_fields", 2, 1, [2]), ("a", "too_many_fields", 2, 2, [3, 6]), ("b", "too_many_fields", 0, 1, [2])]
    export = read_table(spark, sf001, "vitals_export")
    counted = {r["file_name"]: r["n_bad_width"] for r in csv_export.export_file_audit(export).collect() if r["n_bad_width"]}
    reported = csv_export.quarantine_report(export).groupBy("file_name").sum("n_lines").collect()
    assert {r[0]: r[1] for r in reported} == counted
