"""Reference SQL for the reports in `reports.py`.

Each constant states in plain DuckDB SQL what the matching report returns,
over views named after the tables. The tests run both and compare; the
Spark plans themselves never use these strings.
"""

# Usable reading: key and code present, value neither null nor NaN.
_USABLE = "PATIENT_NUM IS NOT NULL AND OBSERVATION_CODE IS NOT NULL AND NOT isnan(OBSV_VALUE_NUMERIC)"

OBSERVATION_STATS_SQL = """
SELECT PATIENT_NUM, OBSERVATION_CODE,
       count(v) AS n_values, min(v) AS OBS_MIN, max(v) AS OBS_MAX,
       avg(v) AS OBS_MEAN, stddev_samp(v) AS OBS_std
FROM (SELECT PATIENT_NUM, OBSERVATION_CODE,
             CASE WHEN isnan(OBSV_VALUE_NUMERIC) THEN NULL ELSE OBSV_VALUE_NUMERIC END AS v
      FROM vitals_history
      WHERE PATIENT_NUM IS NOT NULL AND OBSERVATION_CODE IS NOT NULL)
GROUP BY PATIENT_NUM, OBSERVATION_CODE
"""

PROJECT_COLUMNS_SQL = "SELECT PATIENT_NUM, AGE, GENDER_NAME FROM vitals_history"

RENAME_STATS_SQL = """
SELECT PATIENT_NUM, OBSERVATION_CODE, min(v) AS OBS_MIN, max(v) AS OBS_MAX, avg(v) AS OBS_MEAN,
       stddev_samp(v) AS OBS_std
FROM (SELECT PATIENT_NUM, OBSERVATION_CODE,
             CASE WHEN isnan(OBSV_VALUE_NUMERIC) THEN NULL ELSE OBSV_VALUE_NUMERIC END AS v
      FROM vitals_history
      WHERE PATIENT_NUM IS NOT NULL AND OBSERVATION_CODE IS NOT NULL)
GROUP BY PATIENT_NUM, OBSERVATION_CODE
"""

DISTINCT_DEMOGRAPHICS_SQL = "SELECT DISTINCT PATIENT_NUM, AGE, GENDER_NAME FROM vitals_history"

DISTINCT_LABELS_SQL = "SELECT DISTINCT PATIENT_NUM, READMISSION_FLG FROM vitals_history"

JOIN_LABEL_DEMOGRAPHICS_SQL = """
SELECT l.PATIENT_NUM, l.READMISSION_FLG, d.AGE, d.GENDER_NAME
FROM (SELECT DISTINCT PATIENT_NUM, READMISSION_FLG FROM vitals_history) l
JOIN (SELECT DISTINCT PATIENT_NUM, AGE, GENDER_NAME FROM vitals_history) d
  ON l.PATIENT_NUM = d.PATIENT_NUM
"""

FEATURE_SPEC_SQL = """
WITH per_pair AS (
  SELECT OBSERVATION_CODE AS code,
         count(*) FILTER (WHERE NOT isnan(OBSV_VALUE_NUMERIC)) AS n
  FROM vitals_history
  WHERE PATIENT_NUM IS NOT NULL AND OBSERVATION_CODE IS NOT NULL
  GROUP BY PATIENT_NUM, OBSERVATION_CODE),
per_code AS (SELECT code, max(n) AS max_n FROM per_pair GROUP BY code),
stats(stat, block, need) AS (VALUES ('MAX', 1, 1), ('MEAN', 2, 1), ('MIN', 3, 1), ('std', 4, 2)),
cols AS (SELECT stat, block, code, 'OBS_' || stat || '_' || code AS column_name
         FROM per_code CROSS JOIN stats WHERE max_n >= need)
SELECT CAST(row_number() OVER (ORDER BY block, code) AS INTEGER) AS "position",
       stat, code, column_name
FROM cols WHERE NOT contains(column_name, 'READ')
"""

LABEL_COHORTS_SQL = """
SELECT PATIENT_NUM,
       CASE WHEN count(READMISSION_FLG) > 0 THEN 'labelled' ELSE 'pending' END AS cohort,
       list_sort(list_distinct(list(READMISSION_FLG))) AS labels
FROM vitals_history WHERE PATIENT_NUM IS NOT NULL
GROUP BY PATIENT_NUM
"""

PATIENTS_WITHOUT_READINGS_SQL = """
SELECT PATIENT_NUM, count(*) AS n_rows,
       count(*) FILTER (WHERE OBSERVATION_CODE IS NULL) AS n_null_code,
       count(*) FILTER (WHERE OBSV_VALUE_NUMERIC IS NULL OR isnan(OBSV_VALUE_NUMERIC)) AS n_missing_value
FROM vitals_history WHERE PATIENT_NUM IS NOT NULL
GROUP BY PATIENT_NUM
HAVING count(*) FILTER (WHERE OBSERVATION_CODE IS NOT NULL AND NOT isnan(OBSV_VALUE_NUMERIC)) = 0
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT PATIENT_NUM, bucket, bucket < 20 AS holdout
FROM (SELECT PATIENT_NUM,
             CAST(CAST('0x' || substr(md5('42:' || CAST(PATIENT_NUM AS VARCHAR)), 1, 8) AS BIGINT) % 100
                  AS INTEGER) AS bucket
      FROM (SELECT DISTINCT PATIENT_NUM FROM vitals_history WHERE PATIENT_NUM IS NOT NULL))
"""

CONFLICTING_DEMOGRAPHICS_SQL = """
SELECT PATIENT_NUM, count(*) AS n_pairs,
       list_sort(list_distinct(list(AGE))) AS ages,
       list_sort(list_distinct(list(GENDER_NAME))) AS genders
FROM (SELECT DISTINCT PATIENT_NUM, AGE, GENDER_NAME FROM vitals_history WHERE PATIENT_NUM IS NOT NULL)
GROUP BY PATIENT_NUM HAVING count(*) > 1
"""

CONFLICTING_LABELS_SQL = """
SELECT PATIENT_NUM,
       count(DISTINCT READMISSION_FLG) + max(CASE WHEN READMISSION_FLG IS NULL THEN 1 ELSE 0 END) AS n_labels,
       count(*) FILTER (WHERE READMISSION_FLG = 0) AS rows_0,
       count(*) FILTER (WHERE READMISSION_FLG = 1) AS rows_1,
       count(*) FILTER (WHERE READMISSION_FLG IS NULL) AS rows_null
FROM vitals_history WHERE PATIENT_NUM IS NOT NULL
GROUP BY PATIENT_NUM
HAVING count(DISTINCT READMISSION_FLG) + max(CASE WHEN READMISSION_FLG IS NULL THEN 1 ELSE 0 END) > 1
"""

READING_QUALITY_PROFILE_SQL = """
SELECT OBSERVATION_CODE, count(*) AS n_rows,
       count(*) FILTER (WHERE OBSV_VALUE_NUMERIC IS NULL) AS n_null_value,
       count(*) FILTER (WHERE isnan(OBSV_VALUE_NUMERIC)) AS n_nan_value,
       count(*) FILTER (WHERE NOT isnan(OBSV_VALUE_NUMERIC)) AS n_usable,
       count(*) FILTER (WHERE PATIENT_NUM IS NULL) AS n_null_patient,
       count(DISTINCT PATIENT_NUM) FILTER (WHERE NOT isnan(OBSV_VALUE_NUMERIC)) AS n_patients,
       min(OBSV_VALUE_NUMERIC) FILTER (WHERE NOT isnan(OBSV_VALUE_NUMERIC)) AS min_value,
       max(OBSV_VALUE_NUMERIC) FILTER (WHERE NOT isnan(OBSV_VALUE_NUMERIC)) AS max_value
FROM vitals_history GROUP BY OBSERVATION_CODE
"""

_ALL = (
    "PATIENT_NUM, AGE, GENDER_NAME, OBSERVATION_CODE, OBSV_VALUE_NUMERIC, READMISSION_FLG, "
    "PATIENT_NAME, RESIDENCE, CONDITION, ONSET_DATE, MEASURED_AT, DAYS_SINCE_DISCHARGE"
)

DUPLICATE_READINGS_SQL = f"""
SELECT {_ALL}, LOADED_AT, count(*) AS copies
FROM vitals_history GROUP BY {_ALL}, LOADED_AT HAVING count(*) > 1
"""

RESENT_READINGS_SQL = f"""
SELECT PATIENT_NUM, OBSERVATION_CODE, MEASURED_AT, OBSV_VALUE_NUMERIC,
       count(*) AS n_rows, count(DISTINCT LOADED_AT) AS n_loads,
       min(LOADED_AT) AS first_loaded, max(LOADED_AT) AS last_loaded
FROM vitals_history GROUP BY {_ALL} HAVING count(DISTINCT LOADED_AT) > 1
"""

LATE_ARRIVAL_PROFILE_SQL = """
SELECT CAST(date_trunc('month', make_timestamp(epoch_us(MEASURED_AT))) AS DATE) AS month,
       count(*) AS n_rows,
       count(*) FILTER (WHERE lag > 86400) AS n_late,
       max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag < 0) AS n_negative
FROM (SELECT MEASURED_AT,
             CAST(floor((epoch_us(LOADED_AT) - epoch_us(MEASURED_AT)) / 1000000.0) AS BIGINT) AS lag
      FROM vitals_history WHERE MEASURED_AT IS NOT NULL)
GROUP BY 1
"""

CODE_CASE_COLLISIONS_SQL = """
WITH c AS (
  SELECT OBSERVATION_CODE AS code, count(*) AS n_rows
  FROM (SELECT OBSERVATION_CODE FROM vitals_history
        UNION ALL SELECT OBSERVATION_CODE FROM vitals_inbound)
  WHERE OBSERVATION_CODE IS NOT NULL GROUP BY 1),
f AS (SELECT code, lower(trim(code)) AS folded, n_rows FROM c)
SELECT code, folded, n_rows FROM f
WHERE folded IN (SELECT folded FROM f GROUP BY folded HAVING count(*) > 1)
"""

FEATURE_DRIFT_SQL = f"""
WITH t AS (SELECT OBSERVATION_CODE AS code, count(*) AS n, avg(OBSV_VALUE_NUMERIC) AS m,
                  stddev_samp(OBSV_VALUE_NUMERIC) AS s
           FROM vitals_history WHERE {_USABLE} GROUP BY 1),
     s AS (SELECT OBSERVATION_CODE AS code, count(*) AS n, avg(OBSV_VALUE_NUMERIC) AS m,
                  stddev_samp(OBSV_VALUE_NUMERIC) AS s
           FROM vitals_inbound WHERE {_USABLE} GROUP BY 1)
SELECT t.code, t.n AS train_rows, s.n AS score_rows, t.m AS train_mean, s.m AS score_mean,
       t.s AS train_std, s.s AS score_std,
       CASE WHEN t.s IS NULL OR t.s = 0 THEN NULL ELSE (s.m - t.m) / t.s END AS shift
FROM t JOIN s ON t.code = s.code
"""

UNSEEN_CODES_SQL = f"""
WITH t AS (SELECT OBSERVATION_CODE AS code FROM vitals_history WHERE {_USABLE} GROUP BY 1),
     s AS (SELECT OBSERVATION_CODE AS code, count(*) AS n FROM vitals_inbound WHERE {_USABLE} GROUP BY 1)
SELECT coalesce(t.code, s.code) AS code,
       t.code IS NOT NULL AS in_training,
       s.code IS NOT NULL AS in_scoring,
       coalesce(s.n, 0) AS scoring_rows,
       coalesce(t.code IS NOT NULL AND NOT contains(t.code, 'READ'), false) AS used
FROM t FULL OUTER JOIN s ON t.code = s.code
"""

_ORDER_ALL = ", ".join(f"{c.strip()} ASC NULLS FIRST" for c in (_ALL + ", LOADED_AT").split(","))

PREVIEW_ROWS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {_ORDER_ALL}) AS INTEGER) AS row_no, {_ALL}, LOADED_AT
  FROM vitals_history)
WHERE row_no <= 5
"""

LATEST_PREDICTION_PER_PATIENT_SQL = """
WITH d AS (SELECT DISTINCT PATIENT_NUM, MODEL_ID, SCORED_AT, prediction, probability FROM readmission_scores),
r AS (SELECT *, row_number() OVER (PARTITION BY PATIENT_NUM, MODEL_ID
                                    ORDER BY SCORED_AT DESC, prediction DESC, probability DESC NULLS LAST) AS rn
      FROM d),
n AS (SELECT PATIENT_NUM, MODEL_ID, count(DISTINCT SCORED_AT) AS n_runs FROM d GROUP BY 1, 2)
SELECT r.PATIENT_NUM, r.MODEL_ID, SCORED_AT, prediction, probability, n_runs
FROM r JOIN n ON r.PATIENT_NUM = n.PATIENT_NUM AND r.MODEL_ID = n.MODEL_ID
WHERE rn = 1
"""

SCORE_DISTRIBUTION_SQL = """
SELECT MODEL_ID,
       CASE WHEN probability IS NULL THEN NULL WHEN probability >= 1 THEN 9
            ELSE CAST(floor(probability * 10) AS INTEGER) END AS decile,
       count(*) AS n_rows, count(*) FILTER (WHERE prediction = 1) AS n_predicted_1
FROM (SELECT DISTINCT PATIENT_NUM, MODEL_ID, SCORED_AT, prediction, probability FROM readmission_scores)
GROUP BY 1, 2
"""

PREDICTION_OUTCOME_EVAL_SQL = """
WITH d AS (SELECT DISTINCT PATIENT_NUM, MODEL_ID, SCORED_AT, prediction FROM readmission_scores),
l AS (SELECT *, row_number() OVER (PARTITION BY PATIENT_NUM, MODEL_ID
                                    ORDER BY SCORED_AT DESC, prediction DESC) AS rn FROM d),
o AS (SELECT PATIENT_NUM, max(READMISSION_FLG) AS outcome FROM vitals_inbound
      WHERE PATIENT_NUM IS NOT NULL AND READMISSION_FLG IS NOT NULL
      GROUP BY 1 HAVING min(READMISSION_FLG) = max(READMISSION_FLG)),
j AS (SELECT l.MODEL_ID, o.outcome AS y, l.prediction AS p FROM l JOIN o ON l.PATIENT_NUM = o.PATIENT_NUM
      WHERE rn = 1),
c AS (SELECT MODEL_ID, count(*) AS n,
             count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y <> 1 AND p = 1) AS fp,
             count(*) FILTER (WHERE y <> 1 AND p <> 1) AS tn, count(*) FILTER (WHERE y = 1 AND p <> 1) AS fn
      FROM j GROUP BY 1)
SELECT MODEL_ID, n, tp, fp, tn, fn,
       CASE WHEN n = 0 THEN NULL ELSE CAST(tp + tn AS DOUBLE) / n END AS accuracy,
       CASE WHEN tp + fp = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall
FROM c
"""

QUARANTINE_SQL = """
SELECT *, CASE WHEN PATIENT_NUM IS NULL THEN 'null_patient'
               WHEN OBSERVATION_CODE IS NULL THEN 'null_code'
               WHEN OBSV_VALUE_NUMERIC IS NULL THEN 'null_value'
               ELSE 'nan_value' END AS reason
FROM vitals_history
WHERE PATIENT_NUM IS NULL OR OBSERVATION_CODE IS NULL OR OBSV_VALUE_NUMERIC IS NULL
   OR isnan(OBSV_VALUE_NUMERIC)
"""

# Patients whose recorded outcomes agree; `{}` is the readings table.
_AGREED = """
SELECT PATIENT_NUM, max(READMISSION_FLG) AS outcome, min(LOADED_AT) AS arrived_at
FROM {} WHERE PATIENT_NUM IS NOT NULL AND READMISSION_FLG IS NOT NULL
GROUP BY PATIENT_NUM HAVING count(DISTINCT READMISSION_FLG) = 1
"""

SCORE_CALIBRATION_SQL = f"""
SELECT MODEL_ID, least(floor(probability * 10), 9)::INT AS band, count(*) AS n_patients,
       avg(probability) AS mean_probability, count(*) FILTER (outcome = 1) AS n_readmitted,
       count(*) FILTER (outcome = 1) / count(*) AS observed_rate
FROM (SELECT s.*, o.outcome,
             row_number() OVER (PARTITION BY PATIENT_NUM, MODEL_ID ORDER BY SCORED_AT DESC, probability DESC) AS n
      FROM readmission_scores s JOIN ({_AGREED.format("vitals_inbound")}) o USING (PATIENT_NUM)
      WHERE SCORED_AT < arrived_at AND probability BETWEEN 0 AND 1)
WHERE n = 1 GROUP BY ALL
"""

READMISSION_BY_CONDITION_SQL = f"""
SELECT condition, count(*) AS n_patients, count(*) FILTER (outcome = 1) AS n_readmitted,
       count(*) FILTER (outcome = 1) / count(*) AS readmission_rate
FROM (SELECT DISTINCT PATIENT_NUM, lower(trim(split_part(CONDITION, ';', 1), ' ')) AS condition FROM vitals_history)
JOIN ({_AGREED.format("vitals_history")}) USING (PATIENT_NUM)
WHERE condition <> '' GROUP BY condition
"""

VITAL_TRENDS_SQL = """
WITH r AS (
  SELECT DISTINCT PATIENT_NUM, OBSERVATION_CODE, OBSV_VALUE_NUMERIC AS v, MEASURED_AT AS t FROM vitals_history
  WHERE PATIENT_NUM IS NOT NULL AND OBSERVATION_CODE IS NOT NULL AND MEASURED_AT IS NOT NULL
    AND OBSV_VALUE_NUMERIC IS NOT NULL AND NOT isnan(OBSV_VALUE_NUMERIC)
), e AS (SELECT *, min(t) OVER w AS a, max(t) OVER w AS b FROM r WINDOW w AS (PARTITION BY PATIENT_NUM, OBSERVATION_CODE))
SELECT PATIENT_NUM, OBSERVATION_CODE, count(*) AS n_readings, min(t) AS first_at, max(t) AS last_at,
  avg(v) FILTER (WHERE t = a) AS first_value, avg(v) FILTER (WHERE t = b) AS last_value,
  CASE WHEN min(t) < max(t) THEN regr_slope(v, (epoch_us(t) - epoch_us(a)) / 86400e6) END AS slope_per_day
FROM e GROUP BY PATIENT_NUM, OBSERVATION_CODE
"""

RESCORE_BACKLOG_SQL = """
WITH arrived AS (
  SELECT PATIENT_NUM, min(LOADED_AT) AS arrival FROM vitals_inbound
  WHERE OBSERVATION_CODE IS NOT NULL AND OBSV_VALUE_NUMERIC IS NOT NULL AND NOT isnan(OBSV_VALUE_NUMERIC)
    AND PATIENT_NUM IN (SELECT PATIENT_NUM FROM vitals_inbound GROUP BY 1 HAVING count(READMISSION_FLG) = 0)
  GROUP BY PATIENT_NUM, OBSERVATION_CODE, OBSV_VALUE_NUMERIC, MEASURED_AT
), scored AS (SELECT PATIENT_NUM, max(SCORED_AT) AS last FROM readmission_scores GROUP BY 1)
SELECT PATIENT_NUM, max(last) AS last_scored_at, count(*) AS n_new_readings, min(arrival) AS oldest_new_at
FROM arrived LEFT JOIN scored USING (PATIENT_NUM) WHERE last IS NULL OR arrival > last GROUP BY PATIENT_NUM
"""

CARE_WORKLIST_SQL = """
WITH current AS (
  SELECT * FROM readmission_scores QUALIFY row_number() OVER (
    PARTITION BY PATIENT_NUM ORDER BY SCORED_AT DESC, MODEL_ID DESC, probability DESC NULLS LAST, prediction DESC) = 1
), latest AS (
  SELECT i.PATIENT_NUM,
    (SELECT PATIENT_NAME FROM vitals_inbound x WHERE x.PATIENT_NUM = i.PATIENT_NUM AND PATIENT_NAME IS NOT NULL
     ORDER BY LOADED_AT DESC, PATIENT_NAME DESC LIMIT 1) AS PATIENT_NAME,
    (SELECT AGE FROM vitals_inbound x WHERE x.PATIENT_NUM = i.PATIENT_NUM AND AGE IS NOT NULL
     ORDER BY LOADED_AT DESC, AGE DESC LIMIT 1) AS AGE,
    (SELECT RESIDENCE FROM vitals_inbound x WHERE x.PATIENT_NUM = i.PATIENT_NUM AND RESIDENCE IS NOT NULL
     ORDER BY LOADED_AT DESC, RESIDENCE DESC LIMIT 1) AS RESIDENCE,
    (SELECT CONDITION FROM vitals_inbound x WHERE x.PATIENT_NUM = i.PATIENT_NUM AND CONDITION IS NOT NULL
     ORDER BY LOADED_AT DESC, CONDITION DESC LIMIT 1) AS CONDITION,
    max(MEASURED_AT) AS last_measured_at
  FROM vitals_inbound i GROUP BY i.PATIENT_NUM HAVING count(READMISSION_FLG) = 0
)
SELECT PATIENT_NUM, PATIENT_NAME, AGE, RESIDENCE, CONDITION, last_measured_at, probability, SCORED_AT, MODEL_ID
FROM latest JOIN current USING (PATIENT_NUM) WHERE prediction = 1
"""

SETTLE_OUTCOMES_SQL = """
WITH settled AS (
  SELECT PATIENT_NUM, max(READMISSION_FLG) AS outcome FROM vitals_inbound WHERE PATIENT_NUM IS NOT NULL
  GROUP BY 1 HAVING count(DISTINCT READMISSION_FLG) = 1
), candidates AS (
  SELECT i.* REPLACE (outcome AS READMISSION_FLG) FROM vitals_inbound i JOIN settled USING (PATIENT_NUM)
), added AS (
  SELECT * EXCLUDE (LOADED_AT) FROM candidates EXCEPT SELECT * EXCLUDE (LOADED_AT) FROM vitals_history
)
SELECT c.* EXCLUDE (LOADED_AT), min(c.LOADED_AT) AS LOADED_AT FROM candidates c
WHERE EXISTS (
  SELECT 1 FROM added a WHERE a.PATIENT_NUM = c.PATIENT_NUM AND a.AGE IS NOT DISTINCT FROM c.AGE
    AND a.GENDER_NAME IS NOT DISTINCT FROM c.GENDER_NAME AND a.OBSERVATION_CODE IS NOT DISTINCT FROM c.OBSERVATION_CODE
    AND a.OBSV_VALUE_NUMERIC IS NOT DISTINCT FROM c.OBSV_VALUE_NUMERIC AND a.READMISSION_FLG = c.READMISSION_FLG
    AND a.PATIENT_NAME IS NOT DISTINCT FROM c.PATIENT_NAME AND a.RESIDENCE IS NOT DISTINCT FROM c.RESIDENCE
    AND a.CONDITION IS NOT DISTINCT FROM c.CONDITION AND a.ONSET_DATE IS NOT DISTINCT FROM c.ONSET_DATE
    AND a.MEASURED_AT IS NOT DISTINCT FROM c.MEASURED_AT AND a.DAYS_SINCE_DISCHARGE IS NOT DISTINCT FROM c.DAYS_SINCE_DISCHARGE)
GROUP BY ALL
"""

PATIENT_VERSIONS_SQL = """
WITH r AS (SELECT * FROM vitals_history UNION ALL BY NAME SELECT * FROM vitals_inbound), t AS (
  SELECT PATIENT_NUM, MEASURED_AT, max(AGE) AS a, max(GENDER_NAME) AS g, max(PATIENT_NAME) AS p, max(RESIDENCE) AS h,
         max(CONDITION) AS c, max(ONSET_DATE) AS o
  FROM r WHERE PATIENT_NUM IS NOT NULL AND MEASURED_AT IS NOT NULL GROUP BY ALL
), f AS (
  SELECT PATIENT_NUM, MEASURED_AT, {
    'a': coalesce(last_value(a IGNORE NULLS) OVER b, first_value(a IGNORE NULLS) OVER n),
    'g': coalesce(last_value(g IGNORE NULLS) OVER b, first_value(g IGNORE NULLS) OVER n),
    'p': coalesce(last_value(p IGNORE NULLS) OVER b, first_value(p IGNORE NULLS) OVER n),
    'h': coalesce(last_value(h IGNORE NULLS) OVER b, first_value(h IGNORE NULLS) OVER n),
    'c': coalesce(last_value(c IGNORE NULLS) OVER b, first_value(c IGNORE NULLS) OVER n),
    'o': coalesce(last_value(o IGNORE NULLS) OVER b, first_value(o IGNORE NULLS) OVER n)} AS s
  FROM t WINDOW b AS (PARTITION BY PATIENT_NUM ORDER BY MEASURED_AT ROWS UNBOUNDED PRECEDING),
    n AS (PARTITION BY PATIENT_NUM ORDER BY MEASURED_AT ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), v AS (
  SELECT * FROM f WINDOW w AS (PARTITION BY PATIENT_NUM ORDER BY MEASURED_AT)
  QUALIFY row_number() OVER w = 1 OR lag(s) OVER w IS DISTINCT FROM s
)
SELECT PATIENT_NUM, row_number() OVER w AS version, MEASURED_AT AS valid_from, lead(MEASURED_AT) OVER w AS valid_to,
       s.a AS AGE, s.g AS GENDER_NAME, s.p AS PATIENT_NAME, s.h AS RESIDENCE, s.c AS CONDITION, s.o AS ONSET_DATE
FROM v WINDOW w AS (PARTITION BY PATIENT_NUM ORDER BY MEASURED_AT)
"""
