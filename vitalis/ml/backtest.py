"""Testing the training job as it would have run in the past."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.ml.dataset import model_frame
from vitalis.ml.evaluation import exact_auc, score
from vitalis.ml.selection import DEFAULT_CANDIDATES, SingleClassError, select_model
from vitalis.ml.training import training_frame
from vitalis.operators.cohorts import labelled_readings
from vitalis.operators.features import features_internal
from vitalis.schema import KEY, MEASURED_AT
from vitalis.workspace import remove_scratch


def new_patients(readings: DataFrame, start: datetime, end: datetime | None) -> DataFrame:
    """Patients first measured from `start` on and before `end`."""
    first = readings.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min(MEASURED_AT).alias("first"))
    return first.where((F.col("first") >= F.lit(start)) & (F.lit(True) if end is None else F.col("first") < F.lit(end))).select(KEY)


def temporal_backtest(readings: DataFrame, cutoffs: list[datetime], candidates=DEFAULT_CANDIDATES) -> DataFrame:
    """For each cut-off: train on everything labelled and measured before it, and
    test on the patients who came between it and the next one.

    Features are fitted anew each time, from what was known then. Patients seen
    before a cut-off are in its training rows, so none is in its test rows. The
    AUC is null when either rows lack one of the outcomes."""
    spark, known = readings.sparkSession, labelled_readings(readings).where(F.col(MEASURED_AT).isNotNull())
    results = []
    for start, end in zip(cutoffs, [*cutoffs[1:], None]):
        scratch: list[str] = []
        train, spec = training_frame(known.where(F.col(MEASURED_AT) < F.lit(start)), scratch=scratch)
        later = known if end is None else known.where(F.col(MEASURED_AT) < F.lit(end))
        rows = features_internal(later.join(new_patients(known, start, end), KEY, "left_semi"), spec)
        test = model_frame(rows, spec).persist()
        counts = test.agg(F.count("*").alias("rows"), F.coalesce(F.sum("label"), F.lit(0)).cast("long").alias("positives")).first()
        auc = None
        if 0 < counts.positives < counts.rows:
            try:
                auc = exact_auc(score(select_model(train, candidates)[1], test, ["label"]))
            except SingleClassError:
                pass  # Nothing to learn from yet.
        results.append((start, train.count(), counts.rows, counts.positives, auc))
        train.unpersist()
        test.unpersist()
        remove_scratch(spark, scratch)
    return spark.createDataFrame(results, "cutoff timestamp, train_rows long, test_rows long, test_positives long, auc double")
