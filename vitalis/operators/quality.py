"""Data-quality reports over the readings tables.

These explain why the feature matrix looks the way it does: which rows feed
no statistic, which are stored twice, which arrive late, which codes differ
between training and scoring. Each is a declarative aggregate, so Catalyst
prunes the scan to the columns used and aggregates partially before the
shuffle. Reports that must compare whole rows shuffle row hashes first, then
only the candidate rows, to group them exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.functions.columns import clean_value, count_where, is_usable_value, utc_month
from vitalis.schema import DEFAULT_ROLES, LOADED_AT, MEASURED_AT, READINGS_COLUMNS, Roles

# Quarantine reasons, in the order they are tested.
QUARANTINE_REASONS = ("null_patient", "null_code", "null_value", "nan_value")
# Seconds after which a reading counts as late.
LATE_AFTER_SECONDS = 86_400
# Bits of a row's hash that tell repeated rows from others: at most 2**20 words of 64 marks.
HASH_BITS = 26


def usable_readings(readings: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Rows that feed a statistic: key and code present, value a number."""
    return readings.where(
        F.col(roles.key).isNotNull() & F.col(roles.code).isNotNull() & is_usable_value(roles.value)
    )


def reading_quality_profile(readings: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Per code (null codes forming one row): row counts, null and NaN
    values, usable rows, null keys, distinct patients and value range."""
    v, k = F.col(roles.value), F.col(roles.key)
    usable = is_usable_value(v)
    return readings.groupBy(roles.code).agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_where(v.isNull()).alias("n_null_value"),
        count_where(F.isnan(v)).alias("n_nan_value"),
        count_where(usable).alias("n_usable"),
        count_where(k.isNull()).alias("n_null_patient"),
        F.count_distinct(F.when(usable, k)).alias("n_patients"),
        F.min(F.when(usable, v)).alias("min_value"),
        F.max(F.when(usable, v)).alias("max_value"),
    )


def _row_hash(df: DataFrame, cols: list[str]):
    """64-bit hash of the given columns; equal rows (null equal to null, NaN
    to NaN, -0.0 to 0.0) always hash alike."""
    parts = []
    for name in cols:
        c = F.col(name)
        if df.schema[name].dataType.typeName() in ("double", "float"):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        parts.append(c)
    return F.xxhash64(*parts)


def _repeated_candidates(df: DataFrame, cols: list[str]) -> DataFrame:
    """The rows whose values in `cols` may occur more than once, and few others.

    Only 8-byte hashes are shuffled. The last HASH_BITS bits of the repeated
    ones are marked in a bitmap, whose size doesn't grow with the table, and rows
    without a mark drop out where they are read. The rest is to be grouped
    exactly, so that equal hashes cost time, never correctness.
    """
    word, bit = F.shiftright(F.col("_h").bitwiseAND(F.lit((1 << HASH_BITS) - 1)), 6), F.col("_h").bitwiseAND(F.lit(63)).cast("int")
    hashed = df.withColumn("_h", _row_hash(df, cols))
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    marks = repeated.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_marks"))
    marked = (word == F.col("_word")) & (F.getbit("_marks", bit) == 1)
    return hashed.join(F.broadcast(marks), marked, "left_semi").select(*df.columns)


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (null equals null, NaN equals
    NaN, as in Spark's grouping) with more than one copy."""
    cols = [c for c in READINGS_COLUMNS if c in readings.columns]
    candidates = _repeated_candidates(readings.select(*cols), cols)
    grouped = candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") > 1)


def resent_readings(readings: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Groups equal in every column except the load time that were loaded
    more than once."""
    cols = [c for c in READINGS_COLUMNS if c in readings.columns and c != LOADED_AT]
    candidates = _repeated_candidates(readings.select(*cols, LOADED_AT), cols)
    grouped = candidates.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(LOADED_AT).alias("n_loads"),
        F.min(LOADED_AT).alias("first_loaded"),
        F.max(LOADED_AT).alias("last_loaded"),
    )
    return grouped.where(F.col("n_loads") > 1).select(
        roles.key, roles.code, MEASURED_AT, roles.value, "n_rows", "n_loads", "first_loaded", "last_loaded"
    )


def quarantine_reason(roles: Roles = DEFAULT_ROLES):
    """The first reason a row cannot feed a statistic, or null."""
    v = F.col(roles.value)
    return (
        F.when(F.col(roles.key).isNull(), F.lit(QUARANTINE_REASONS[0]))
        .when(F.col(roles.code).isNull(), F.lit(QUARANTINE_REASONS[1]))
        .when(v.isNull(), F.lit(QUARANTINE_REASONS[2]))
        .when(F.isnan(v), F.lit(QUARANTINE_REASONS[3]))
    )


def reading_quarantine(readings: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Rows that cannot feed any statistic, unchanged, with the reason.

    Together with `usable_readings` this partitions the table exactly.
    """
    return readings.withColumn("reason", quarantine_reason(roles)).where(F.col("reason").isNotNull())


def late_arrival_profile(readings: DataFrame) -> DataFrame:
    """Per UTC month of measurement: rows, rows loaded over a day late,
    the largest lag and rows loaded before they were measured."""
    lag = F.floor((F.unix_micros(LOADED_AT) - F.unix_micros(MEASURED_AT)) / F.lit(1_000_000)).cast("bigint")
    rows = readings.where(F.col(MEASURED_AT).isNotNull()).select(
        utc_month(MEASURED_AT).alias("month"), lag.alias("_lag")
    )
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_where(F.col("_lag") > LATE_AFTER_SECONDS).alias("n_late"),
        F.max("_lag").alias("max_lag_seconds"),
        count_where(F.col("_lag") < 0).alias("n_negative"),
    )


def code_case_collisions(tables: list[DataFrame], roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Codes whose trimmed, lower-cased form equals that of another code.

    Counts are aggregated per table before the union, so only one row per
    (table, code) crosses the shuffle.
    """
    per_table = [
        t.where(F.col(roles.code).isNotNull()).groupBy(roles.code).agg(F.count(F.lit(1)).alias("_n"))
        for t in tables
    ]
    counts = per_table[0]
    for t in per_table[1:]:
        counts = counts.unionByName(t)
    codes = counts.groupBy(roles.code).agg(F.sum("_n").alias("n_rows"))
    codes = codes.withColumn("folded", F.lower(F.trim(F.col(roles.code))))
    # One row per folded form with its number of distinct codes; bounded by
    # the code vocabulary.
    folds = codes.groupBy("folded").agg(F.count(F.lit(1)).alias("_n_codes"))
    return (
        codes.join(folds.where(F.col("_n_codes") > 1), "folded", "inner")
        .select(F.col(roles.code).alias("code"), "folded", "n_rows")
    )


def usable_values_per_code(readings: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Count, mean and sample standard deviation of usable values per code."""
    v = clean_value(roles.value)
    return usable_readings(readings, roles).groupBy(roles.code).agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std")
    )


def feature_drift(training: DataFrame, scoring: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Per code with usable values in both tables: counts, means and sample
    standard deviations, and the mean shift in training standard deviations."""
    t = usable_values_per_code(training, roles).select(
        F.col(roles.code).alias("code"),
        F.col("n").alias("train_rows"),
        F.col("mean").alias("train_mean"),
        F.col("std").alias("train_std"),
    )
    s = usable_values_per_code(scoring, roles).select(
        F.col(roles.code).alias("code"),
        F.col("n").alias("score_rows"),
        F.col("mean").alias("score_mean"),
        F.col("std").alias("score_std"),
    )
    j = t.join(s, "code", "inner")
    shift = F.when(F.col("train_std").isNull() | (F.col("train_std") == 0), F.lit(None).cast("double")).otherwise(
        (F.col("score_mean") - F.col("train_mean")) / F.col("train_std")
    )
    return j.select(
        "code", "train_rows", "score_rows", "train_mean", "score_mean", "train_std", "score_std", shift.alias("shift")
    )


def unseen_codes(
    training: DataFrame, scoring: DataFrame, spec_codes: DataFrame, roles: Roles = DEFAULT_ROLES
) -> DataFrame:
    """Codes with a usable reading in either table: where they occur, how
    many scoring readings they have, and whether the training spec uses them.

    `spec_codes` has one column `code`, the distinct codes of the spec.
    """
    t = usable_readings(training, roles).groupBy(roles.code).agg(F.lit(True).alias("in_training"))
    s = usable_readings(scoring, roles).groupBy(roles.code).agg(F.count(F.lit(1)).alias("scoring_rows"))
    both = t.join(s, roles.code, "full_outer").withColumnRenamed(roles.code, "code")
    used = spec_codes.select("code", F.lit(True).alias("_used"))
    j = both.join(used, "code", "left")
    return j.select(
        "code",
        F.coalesce(F.col("in_training"), F.lit(False)).alias("in_training"),
        F.col("scoring_rows").isNotNull().alias("in_scoring"),
        F.coalesce(F.col("scoring_rows"), F.lit(0)).cast("bigint").alias("scoring_rows"),
        F.coalesce(F.col("_used"), F.lit(False)).alias("used"),
    )


def approx_patients_per_code(readings: DataFrame, roles: Roles = DEFAULT_ROLES, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patients per code (HyperLogLog++, `rsd` relative
    standard deviation); the set of codes itself is exact."""
    return readings.where(F.col(roles.code).isNotNull()).groupBy(roles.code).agg(
        F.approx_count_distinct(roles.key, rsd).alias("approx_patients")
    )


# Percentiles reported per code.
VALUE_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_quantiles(
    df: DataFrame, group: str, value: str, qs: tuple[float, ...], accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles of `value` per `group`, one row per (group, q).

    `percentile_approx` keeps a bounded sketch per group (rank error about
    1/accuracy), merged across partitions; no group is ever collected.
    """
    agg = df.groupBy(group).agg(F.percentile_approx(value, list(qs), accuracy).alias("_vals"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_vals").alias("value"))
    return agg.select(group, F.explode(pairs).alias("_p")).select(
        group, F.col("_p.q").alias("q"), F.col("_p.value").cast("double").alias("value")
    )


def approx_value_quantiles(readings: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Approximate percentiles of the usable readings per code."""
    usable = usable_readings(readings, roles).select(roles.code, F.col(roles.value).alias("_v"))
    return approx_quantiles(usable, roles.code, "_v", VALUE_QUANTILES)
