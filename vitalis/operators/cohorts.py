"""Who is in which cohort: labelled or pending, training or holdout.

All of these group by the patient key with map-side partial aggregation,
so one patient holding a large share of the rows costs one small buffer per
partition rather than a hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.functions.columns import count_where, hash_bucket, is_usable_value
from vitalis.schema import DEFAULT_ROLES, Roles

# Salt and share of the holdout split: md5('42:<key>'), buckets below 20 of 100.
SPLIT_SALT = "42"
SPLIT_BUCKETS = 100
HOLDOUT_BELOW = 20


def label_cohorts(readings: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """One row per patient: 'labelled' when any row carries an outcome,
    else 'pending', with the distinct outcomes ascending.

    Outcomes are deduplicated per patient first, so the collected set is
    bounded by the outcome domain, never by the patient's row count.
    """
    k, lab = roles.key, roles.label
    pairs = readings.where(F.col(k).isNotNull()).select(k, lab).distinct()
    agg = pairs.groupBy(k).agg(F.sort_array(F.collect_list(lab)).alias("labels"))
    return agg.select(
        k,
        F.when(F.size("labels") > 0, F.lit("labelled")).otherwise(F.lit("pending")).alias("cohort"),
        F.col("labels").cast("array<int>").alias("labels"),
    )


def labelled_readings(readings: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Readings whose outcome is known: the training input."""
    return readings.where(F.col(roles.label).isNotNull())


def pending_readings(readings: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Readings of patients none of whose rows carries an outcome."""
    known = readings.where(F.col(roles.label).isNotNull() & F.col(roles.key).isNotNull()).select(roles.key).distinct()
    return readings.join(known, roles.key, "left_anti")


def patients_without_readings(readings: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Patients with rows but no usable reading (non-null code and a value
    that is neither null nor NaN); they drop out of the feature matrix."""
    k, code, v = F.col(roles.key), F.col(roles.code), F.col(roles.value)
    usable = code.isNotNull() & is_usable_value(v)
    agg = readings.where(k.isNotNull()).groupBy(roles.key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_where(code.isNull()).alias("n_null_code"),
        count_where(~is_usable_value(v)).alias("n_missing_value"),
        count_where(usable).alias("_n_usable"),
    )
    return agg.where(F.col("_n_usable") == 0).drop("_n_usable")


def holdout_flag(key_col: str = DEFAULT_ROLES.key):
    """True for keys in the holdout fifth; see `train_test_split`."""
    return hash_bucket(key_col, SPLIT_SALT, SPLIT_BUCKETS) < HOLDOUT_BELOW


def train_test_split(readings: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """One row per distinct patient with its hash bucket and holdout flag.

    The bucket depends on the key alone, so every feature row of a patient
    falls on the same side whatever the partitioning or run.
    """
    keys = readings.where(F.col(roles.key).isNotNull()).select(roles.key).distinct()
    bucket = hash_bucket(roles.key, SPLIT_SALT, SPLIT_BUCKETS)
    return keys.select(roles.key, bucket.alias("bucket")).withColumn(
        "holdout", F.col("bucket") < HOLDOUT_BELOW
    )


def conflicting_demographics(readings: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Patients whose rows disagree on age or gender.

    Pairs are deduplicated before grouping, so the collected arrays hold at
    most one entry per distinct value.
    """
    k = roles.key
    pairs = readings.where(F.col(k).isNotNull()).select(k, roles.age, roles.gender).distinct()
    agg = pairs.groupBy(k).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.array_sort(F.collect_set(roles.age)).alias("ages"),
        F.array_sort(F.collect_set(roles.gender)).alias("genders"),
    )
    return agg.where(F.col("n_pairs") > 1)


def conflicting_labels(readings: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Patients whose rows carry more than one distinct outcome, null
    counting as a value, with row counts per outcome."""
    k, lab = roles.key, F.col(roles.label)
    agg = readings.where(F.col(k).isNotNull()).groupBy(k).agg(
        (F.count_distinct(lab) + F.max(F.when(lab.isNull(), 1).otherwise(0))).alias("n_labels"),
        count_where(lab == 0).alias("rows_0"),
        count_where(lab == 1).alias("rows_1"),
        count_where(lab.isNull()).alias("rows_null"),
    )
    return agg.where(F.col("n_labels") > 1)
