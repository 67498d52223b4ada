"""Parsing raw CSV export files stored one text line per row.

Input rows are (file_name, line_no, line); line 1 of each file is its
header. Files differ in column order and in which columns they carry, so
fields bind by header name. Everything is column expressions over the lines
joined to their file's header: no file is ever gathered into one task, so a
huge file splits across the cluster like any other input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Field texts read as missing.
MISSING_TOKENS = ("NA", "N/A", "NaN", "NULL", "null", "nan", "#N/A", "n/a", "None", "<NA>", "-NaN", "")

# Typed columns an export may carry, in output order, with their types.
EXPORT_COLUMNS = (
    ("PATIENT_NUM", "bigint"),
    ("AGE", "bigint"),
    ("GENDER_NAME", "string"),
    ("OBSERVATION_CODE", "string"),
    ("OBSV_VALUE_NUMERIC", "double"),
    ("READMISSION_FLG", "int"),
    ("PATIENT_NAME", "string"),
    ("RESIDENCE", "string"),
    ("CONDITION", "string"),
    ("MEASURED_AT", "timestamp"),
    ("DAYS_SINCE_DISCHARGE", "int"),
)

# One field after a comma: a quoted field (quotes doubled inside; possessive, so
# long notes neither backtrack nor fill the stack) or plain text, which may
# hold quotes, as in `5 ft 10" tall`.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def clean_line(line: Column) -> Column:
    """The line without a leading byte-order mark or a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def split_fields(line: Column) -> Column:
    """Raw fields of a CSV line, still quoted; commas inside quotes kept."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def well_formed(line: Column, fields: Column) -> Column:
    """True when the fields cover the whole line (quotes balanced)."""
    return F.length(F.concat_ws(",", fields)) == F.length(line)


def unquote(field: Column) -> Column:
    """Field text: surrounding quotes removed and doubled quotes halved."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def missing_to_null(text: Column) -> Column:
    return F.when(text.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(text)


def typed(text: Column, kind: str) -> Column:
    """Field text as `kind`; null when it is not a value of that type."""
    if kind == "string":
        return text
    if kind in ("bigint", "int"):
        t = F.trim(text)
        return F.when(t.rlike(_INTEGER), t.try_cast(kind))
    if kind == "double":
        t = F.trim(text)
        return F.when(t.rlike(_DECIMAL), t.try_cast("double"))
    if kind == "timestamp":
        return F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(_TIMESTAMP_FORMAT + " XXX"))
    raise ValueError(f"unsupported type {kind}")


def header_names(line: Column) -> Column:
    """Column names of a header line, byte-order mark removed."""
    return F.transform(split_fields(clean_line(line)), unquote)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names and, per export column, its
    1-based position in the header (0 when absent)."""
    named = lines.where(F.col("line_no") == 1).select("file_name", header_names(F.col("line")).alias("header_columns"))
    positions = [
        F.array_position("header_columns", F.lit(name)).cast("int").alias(f"_pos_{name}") for name, _ in EXPORT_COLUMNS
    ]
    return named.select("file_name", "header_columns", *positions)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its parsed fields, its file's header and a status:
    'blank', 'bad_width' (field count differs from the header's or quoting
    is broken), 'no_header' or 'ok'.

    The header table has one small row per file; the planner chooses how to
    join it.
    """
    body = lines.where(F.col("line_no") > 1).select("file_name", "line_no", "line", clean_line(F.col("line")).alias("_text"))
    hdr = headers(lines)
    with_fields = body.join(hdr, "file_name", "left").withColumn("_fields", split_fields(F.col("_text")))
    text, fields = F.col("_text"), F.col("_fields")
    status = (
        F.when(text == "", F.lit("blank"))
        .when(F.col("header_columns").isNull(), F.lit("no_header"))
        .when(~well_formed(text, fields), F.lit("bad_width"))
        .when(F.size(fields) != F.size("header_columns"), F.lit("bad_width"))
        .otherwise(F.lit("ok"))
    )
    return with_fields.withColumn("status", status).drop("_text")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every data line that isn't blank, with its `status`: the typed fields of
    the 'ok' ones, bound by header name (columns the file lacks are null), and
    the text of the others in `line`.

    Written partitioned by `status`, one pass over the lines stores both."""
    ok = F.col("status") == "ok"
    # Unquote and null the missing tokens once per line, then pick by position.
    values = classify_lines(lines).where("status <> 'blank'").select(
        "file_name",
        "line_no",
        "status",
        F.when(~ok, F.col("line")).alias("line"),
        *[F.col(f"_pos_{name}") for name, _ in EXPORT_COLUMNS],
        F.when(ok, F.transform("_fields", lambda f: missing_to_null(unquote(f)))).alias("_values"),
    )
    out = []
    for name, kind in EXPORT_COLUMNS:
        pos = F.col(f"_pos_{name}")
        text = F.when(ok & (pos > 0), F.element_at(F.col("_values"), F.greatest(pos, F.lit(1))))
        out.append(typed(text, kind).alias(name))
    return values.select("file_name", "line_no", *out, "line", "status")


def typed_rows(parsed: DataFrame) -> DataFrame:
    """The typed readings among parsed lines."""
    return parsed.where("status = 'ok'").select("file_name", "line_no", *[name for name, _ in EXPORT_COLUMNS])


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """The malformed ones among parsed lines: file, line number, text and reason."""
    return parsed.where("status <> 'ok'").select("file_name", "line_no", "line", F.col("status").alias("reason"))


def parse_export(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed readings, quarantined lines) of raw export lines. Each parses the
    lines when it is read; to store both, write `parse_lines` once."""
    parsed = parse_lines(lines)
    return typed_rows(parsed), quarantined_lines(parsed)


def export_file_audit(lines: DataFrame) -> DataFrame:
    """Per file: lines, header layout, blank, malformed and repeated lines,
    returned rows and rows with a missing value.

    One grouped aggregation over every line (the header line included)
    computes all counts; repeated lines are non-blank lines minus distinct
    non-blank texts.
    """
    classified = classify_lines(lines)
    pos = F.col("_pos_OBSV_VALUE_NUMERIC")
    raw = F.when(pos > 0, F.element_at(F.col("_fields"), F.greatest(pos, F.lit(1))))
    null_value = typed(missing_to_null(unquote(raw)), "double").isNull()
    body = classified.select(
        "file_name",
        "line",
        "status",
        F.lit(None).cast("array<string>").alias("header_columns"),
        ((F.col("status") == "ok") & null_value).alias("_null_value"),
    )
    head = lines.where(F.col("line_no") == 1).select(
        "file_name",
        "line",
        F.lit("header").alias("status"),
        header_names(F.col("line")).alias("header_columns"),
        F.lit(False).alias("_null_value"),
    )
    every = body.unionByName(head)
    # Texts are told apart by their digests, so that no text is shuffled.
    text = F.when(clean_line(F.col("line")) != "", F.unhex(F.sha2("line", 256)))
    status = F.col("status")
    agg = every.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.first("header_columns", ignorenulls=True).alias("header_columns"),
        F.count(F.when(status == "blank", 1)).alias("n_blank"),
        F.count(F.when(status.isin("bad_width", "no_header"), 1)).alias("n_bad_width"),
        F.count(F.when(status == "ok", 1)).alias("n_rows"),
        (F.count(text) - F.count_distinct(text)).alias("n_repeated_lines"),
        F.count(F.when(F.col("_null_value"), 1)).alias("n_null_value"),
    )
    return agg.select(
        "file_name", "n_lines", "header_columns", "n_blank", "n_bad_width", "n_rows", "n_repeated_lines", "n_null_value"
    )


def quarantine_report(lines: DataFrame) -> DataFrame:
    """Per file and reason, the quarantined lines with their numbers, for the
    teams that produce the exports. A file without a header expects no fields.

    Only line numbers are gathered, never texts."""
    expected = F.coalesce(F.when(F.col("header_columns").isNotNull(), F.size("header_columns")), F.lit(0))
    bad = classify_lines(lines).where(F.col("status").isin("bad_width", "no_header")).select(
        "file_name",
        F.when(F.size("_fields") < expected, "too_few_fields").otherwise("too_many_fields").alias("reason"),
        expected.alias("expected_fields"),
        F.col("line_no").cast("bigint").alias("line_no"),
    )
    return bad.groupBy("file_name", "reason").agg(
        F.max("expected_fields").alias("expected_fields"),
        F.count(F.lit(1)).alias("n_lines"),
        F.array_sort(F.collect_list("line_no")).alias("line_nos"),
    )
