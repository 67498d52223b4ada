"""Readings that can be given to researchers."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalis.functions.columns import MICROS_PER_DAY
from vitalis.operators.predictions import condition_name
from vitalis.schema import AGE, CODE, GENDER, KEY, LABEL, MEASURED_AT, VALUE

#: Dates move back by up to so many days.
LONGEST_SHIFT = 365
OLDEST_GROUP = 90


def keyed_digest(secret: str, text: Column) -> Column:
    """HMAC-SHA-256 of `text` under `secret`, in lowercase hex."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def research_extract(readings: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """Every reading that has a patient, without names, residences, notes, keys
    or true dates.

    A patient's rows share a pseudonym, and their dates move back by the same
    number of days, 1 to 365; neither can be worked out without the secret. Age
    (in tens), gender and condition are left out where fewer than `k` patients
    share all three.

    The plan holds what is derived from the secret, so event logs of the job must
    be kept as private as the secret itself."""
    key, tens = F.col(KEY).cast("string"), (F.floor(F.col(AGE) / 10) * 10).cast("int")
    shift = F.conv(F.substring(keyed_digest(secret, F.concat(F.lit("days:"), key)), 1, 12), 16, 10).cast("long")
    condition = condition_name()
    rows = readings.where(F.col(KEY).isNotNull()).select(
        "*",
        F.when(tens.isNotNull(), F.least(tens, F.lit(OLDEST_GROUP))).alias("age_group"),
        F.when(condition != "", condition).alias("condition_group"),
        (1 + shift % LONGEST_SHIFT).cast("int").alias("days"),
    )
    group = ["age_group", GENDER, "condition_group"]
    patients = rows.select(KEY, *group).distinct().groupBy(*group).agg(F.count("*").alias("patients"))
    rare = patients.where(F.col("patients") < k).select(*[F.col(c).alias(f"rare_{c}") for c in group], F.lit(True).alias("rare"))
    marked = rows.join(rare, [F.col(c).eqNullSafe(F.col(f"rare_{c}")) for c in group], "left")
    shown = lambda name: F.when(F.col("rare").isNull(), F.col(name))
    return marked.select(
        keyed_digest(secret, F.concat(F.lit("patient:"), key)).alias("pseudonym"),
        shown("age_group").alias("age_group"),
        shown(GENDER).alias(GENDER),
        shown("condition_group").alias("condition"),
        CODE, VALUE, LABEL,
        F.date_sub("ONSET_DATE", F.col("days")).alias("ONSET_DATE"),
        F.timestamp_micros(F.unix_micros(MEASURED_AT) - F.col("days") * F.lit(MICROS_PER_DAY)).alias(MEASURED_AT),
        "DAYS_SINCE_DISCHARGE",
    )
