"""From long readings to one feature row per patient.

The feature plan, shared by training and scoring:

1. `observation_stats`: min, max, mean and sample standard deviation of
   the usable values per (patient, code). Partial aggregation runs map-side,
   so the shuffle carries one small buffer per (patient, code) and partition,
   whatever the skew of readings per patient.
2. `fit_feature_spec`: which (statistic, code) columns exist, decided once on
   training data and saved with the model.
3. `patient_values`: one row per patient, holding (position, value) pairs of
   the spec's columns for which the patient has a value.
4. Distinct demographics and outcomes, joined to those on the patient key;
   missing cells become 0.

The pairs become a sparse vector for a model, so that neither the plan nor a
row grows with the number of codes. `named_features` turns them into columns
(`OBS_MAX_HR`) for readers who want a table.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalis.functions.columns import clean_value
from vitalis.schema import DEFAULT_ROLES, Roles
from vitalis.workspace import materialize

# Statistic names in output order: pandas sorts these labels, so upper-case
# MAX, MEAN and MIN come before lower-case std.
STAT_ORDER = ("MAX", "MEAN", "MIN", "std")
# Long-statistics column holding each statistic.
STAT_COLUMNS = {"MAX": "OBS_MAX", "MEAN": "OBS_MEAN", "MIN": "OBS_MIN", "std": "OBS_std"}
# Feature columns whose name contains this text are left out (label-leak guard).
DEFAULT_EXCLUDE = "READ"
# Feature rows hold their (position, value) pairs in this column; positions
# count the spec's columns from 0.
VALUES = "_values"
_VECTOR = T.StructType([T.StructField("vector", VectorUDT())])


def observation_stats(readings: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Statistics of the usable values per (patient, code).

    Rows with a null key or code are dropped. NaN counts as missing. The four
    statistics are null when a pair has no usable value, and the standard
    deviation (divisor n - 1) is null for a single value.
    """
    v = "_value"
    usable = readings.where(F.col(roles.key).isNotNull() & F.col(roles.code).isNotNull()).select(
        roles.key, roles.code, clean_value(roles.value).alias(v)
    )
    return usable.groupBy(roles.key, roles.code).agg(
        F.count(v).alias("n_values"),
        F.min(v).alias("OBS_MIN"),
        F.max(v).alias("OBS_MAX"),
        F.avg(v).alias("OBS_MEAN"),
        F.stddev_samp(v).alias("OBS_std"),
    )


@dataclass(frozen=True)
class FeatureColumn:
    stat: str
    code: str

    @property
    def name(self) -> str:
        return f"OBS_{self.stat}_{self.code}"


@dataclass
class FeatureSpec:
    """The feature columns a model was trained on.

    `columns` lists the (statistic, code) pairs in output order: the MAX
    block, then MEAN, MIN and std, codes in code-point order within a block.
    `genders` is the training vocabulary of the gender column, used for the
    one-hot slots of the model input.
    """

    columns: list[FeatureColumn]
    roles: Roles = field(default_factory=Roles)
    genders: list[str] = field(default_factory=list)
    exclude: str = DEFAULT_EXCLUDE

    @property
    def codes(self) -> list[str]:
        """Distinct codes of the spec in code-point order."""
        return sorted({c.code for c in self.columns})

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def to_json(self) -> str:
        return json.dumps(
            {
                "columns": [[c.stat, c.code] for c in self.columns],
                "roles": self.roles.__dict__,
                "genders": self.genders,
                "exclude": self.exclude,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> FeatureSpec:
        d = json.loads(text)
        return cls(
            columns=[FeatureColumn(s, c) for s, c in d["columns"]],
            roles=Roles(**d["roles"]),
            genders=list(d["genders"]),
            exclude=d["exclude"],
        )


def spec_candidates(stats: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Per code, the most usable values any patient has for it.

    A code yields MAX, MEAN and MIN columns once some patient has a value,
    and a std column once some patient has two. The result has one row per
    code, so it is small enough to collect.
    """
    return stats.groupBy(roles.code).agg(F.max("n_values").alias("max_n"))


def spec_from_candidates(
    rows: list[tuple[str, int]], roles: Roles = DEFAULT_ROLES, exclude: str = DEFAULT_EXCLUDE
) -> FeatureSpec:
    """Build the ordered spec from (code, max_n) pairs."""
    cols = []
    for stat in STAT_ORDER:
        need = 2 if stat == "std" else 1
        for code, max_n in sorted(rows, key=lambda r: r[0]):
            col = FeatureColumn(stat, code)
            if max_n is not None and max_n >= need and (not exclude or exclude not in col.name):
                cols.append(col)
    return FeatureSpec(columns=cols, roles=roles, exclude=exclude)


def fit_feature_spec(
    readings: DataFrame,
    roles: Roles = DEFAULT_ROLES,
    exclude: str = DEFAULT_EXCLUDE,
    stats: DataFrame | None = None,
) -> FeatureSpec:
    """Decide the feature columns from training readings.

    Only one row per code reaches the Spark driver; each becomes up to four
    columns of the model.
    """
    stats = stats if stats is not None else observation_stats(readings, roles)
    cand = spec_candidates(stats, roles).collect()
    return spec_from_candidates([(r[0], r[1]) for r in cand], roles, exclude)


def spec_frame(spark, spec: FeatureSpec) -> DataFrame:
    """The spec as a table: position, stat, code, column_name."""
    rows = [(i + 1, c.stat, c.code, c.name) for i, c in enumerate(spec.columns)]
    return spark.createDataFrame(rows, "position int, stat string, code string, column_name string")


def patient_values(stats: DataFrame, spec: FeatureSpec) -> DataFrame:
    """(key, `_values`) of every patient with a usable reading: the pairs of
    position and value that the patient has among the spec's columns.

    A patient whose usable readings are all of codes outside the spec has no
    pairs, like one whose readings are all of excluded codes. The spec is held
    by the Spark driver, so the table of its codes is small enough to broadcast."""
    code, places = spec.roles.code, {}
    for position, column in enumerate(spec.columns):
        places.setdefault(column.code, {})[column.stat] = position
    table = {code: pa.array(places, pa.string())} | {
        f"_at_{stat}": pa.array([found.get(stat) for found in places.values()], pa.int32()) for stat in STAT_ORDER
    }
    positions = F.broadcast(stats.sparkSession.createDataFrame(pa.table(table)))
    pairs = F.filter(
        F.array(*[F.struct(F.col(f"_at_{s}").alias("position"), F.col(STAT_COLUMNS[s]).alias("value")) for s in STAT_ORDER]),
        lambda pair: pair["position"].isNotNull() & pair["value"].isNotNull(),
    )
    present = stats.where(F.col("n_values") > 0).join(positions, code, "left")
    return present.groupBy(spec.roles.key).agg(F.sort_array(F.flatten(F.collect_list(pairs))).alias(VALUES))


def distinct_demographics(readings: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Distinct (patient, age, gender), null being a value in each column."""
    return readings.select(roles.key, roles.age, roles.gender).distinct()


def distinct_labels(readings: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Distinct (patient, outcome), null being a value in each column."""
    return readings.select(roles.key, roles.label).distinct()


def join_label_demographics(readings: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Each patient's distinct outcomes paired with their distinct demographics.

    Many-to-many: two outcomes and two ages give four rows. Null keys never
    match, as the join uses plain equality.
    """
    labels = distinct_labels(readings, roles)
    demo = distinct_demographics(readings, roles)
    return labels.join(demo, roles.key, "inner").select(roles.key, roles.label, roles.age, roles.gender)


def features_internal(
    readings: DataFrame, spec: FeatureSpec, with_label: bool = True, stats: DataFrame | None = None
) -> DataFrame:
    """Feature rows under `spec`: key, [label,] age, gender and `_values`.

    With a label: distinct outcomes x distinct demographics x patients' values.
    Without: distinct demographics x patients' values (the scoring shape).
    All three inputs are reduced before they are joined on the patient key.
    """
    stats = stats if stats is not None else observation_stats(readings, spec.roles)
    left = join_label_demographics(readings, spec.roles) if with_label else distinct_demographics(readings, spec.roles)
    return fill_features(left.join(patient_values(stats, spec), spec.roles.key, "inner"), spec, with_label)


def fill_features(rows: DataFrame, spec: FeatureSpec, with_label: bool = True) -> DataFrame:
    """Feature rows with a missing outcome, age or gender set to 0 ("0" for
    gender), NaN included. The key is left as it is."""
    roles = spec.roles

    def filled(name: str) -> Column:
        kind = rows.schema[name].dataType
        c = clean_value(name) if kind.typeName() in ("double", "float") else F.col(name)
        return F.coalesce(c, F.lit(0).cast(kind)).alias(name)

    head = [filled(roles.label)] if with_label else []
    return rows.select(
        roles.key, *head, filled(roles.age), F.coalesce(roles.gender, F.lit("0")).alias(roles.gender), VALUES
    )


def labelled_feature_rows(
    readings: DataFrame,
    roles: Roles = DEFAULT_ROLES,
    exclude: str = DEFAULT_EXCLUDE,
    spec: FeatureSpec | None = None,
    scratch: list[str] | None = None,
) -> tuple[DataFrame, FeatureSpec]:
    """Labelled feature rows and the spec they follow.

    The long statistics are materialized once and feed both the spec and
    the pivot, so the readings are aggregated a single time; their folder
    is added to `scratch` when given.
    """
    stats = materialize(observation_stats(readings, roles), scratch)
    spec = spec or fit_feature_spec(readings, roles, exclude, stats=stats)
    return features_internal(readings, spec, True, stats), spec


def public_names(spec: FeatureSpec, others: list[str]) -> list[str]:
    """A column name for each feature, beside the columns `others`.

    Spark can't store columns whose names differ only in case (`OBS_MAX_HR`,
    `OBS_MAX_hr`), so of such names all but the first in code-point order get
    a number: `OBS_MAX_hr_2`.
    """
    taken = {c.lower() for c in others} | {n.lower() for n in spec.names}
    used, public = set(), {}
    for name in sorted(spec.names):
        found, k = name, 2
        while found.lower() in used or (k > 2 and found.lower() in taken):
            found, k = f"{name}_{k}", k + 1
        used.add(found.lower())
        public[name] = found
    return [public[name] for name in spec.names]


def named_features(rows: DataFrame, spec: FeatureSpec, missing: float | None = 0.0) -> DataFrame:
    """Feature rows as a table: a column for each feature instead of `_values`,
    holding `missing` where the patient has no value.

    This is for output; its plan grows with the number of features."""
    others = [c for c in rows.columns if c != VALUES]
    names = public_names(spec, others)
    # Cells are looked up in an array with a place for every feature.
    cells = rows.select(*others, F.map_from_entries(VALUES).alias("_cells")).select(
        *others, F.transform(F.sequence(F.lit(0), F.lit(len(names))), lambda i: F.try_element_at("_cells", i)).alias("_cells")
    )
    cell = lambda i: F.get("_cells", F.lit(i))
    return cells.select(*others, *[F.coalesce(cell(i), F.lit(missing)).alias(name) for i, name in enumerate(names)])


def patient_features(
    readings: DataFrame,
    roles: Roles = DEFAULT_ROLES,
    exclude: str = DEFAULT_EXCLUDE,
    spec: FeatureSpec | None = None,
) -> DataFrame:
    """The labelled feature matrix of a readings table.

    Key, outcome, age and gender, then `OBS_<stat>_<code>` columns in the
    spec's order, zero-filled. When no spec is given one is fitted on the
    same readings.
    """
    feats, spec = labelled_feature_rows(readings, roles, exclude, spec)
    return named_features(feats, spec)


def inference_features(readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Scoring feature rows aligned to a training spec.

    Exactly the spec's columns: codes missing here become 0, codes unseen in
    training are ignored. Any outcome column present is not used.
    """
    return named_features(features_internal(readings, spec, False), spec)


def sparse_vector(pairs: Column, size: int) -> Column:
    """A Spark ML vector of `size` places from its (position, value) pairs in
    order. Reading it from JSON is what makes a vector out of arrays without
    filling its empty places."""
    # Type 0 is a sparse vector.
    parts = F.struct(
        F.lit(0).alias("type"), F.lit(size).alias("size"), pairs["position"].alias("indices"), pairs["value"].alias("values")
    )
    return F.from_json(F.to_json(F.struct(parts.alias("vector"))), _VECTOR)["vector"]


def feature_vector(spec: FeatureSpec) -> Column:
    """Model input of a feature row: age, gender one-hot, an unseen-gender
    slot, then the spec's features in order. Key and label never enter."""
    roles, genders = spec.roles, len(spec.genders)
    known = F.array_position(F.array(*map(F.lit, spec.genders)).cast("array<string>"), F.col(roles.gender)).cast("int")
    pair = lambda position, value: F.struct(position.cast("int").alias("position"), value.cast("double").alias("value"))
    first = F.array(pair(F.lit(0), F.col(roles.age)), pair(F.when(known > 0, known).otherwise(genders + 1), F.lit(1)))
    later = F.transform(VALUES, lambda p: pair(p["position"] + (genders + 2), p["value"]))
    return sparse_vector(F.concat(first, later), genders + 2 + len(spec.columns))


def feature_array(spec: FeatureSpec) -> Column:
    """`feature_vector` as array<double>, with every place filled."""
    return vector_to_array(feature_vector(spec))
