"""Reference SQL for the registry and publishing jobs, in plain DuckDB SQL
over views named after the tables. Tests compare the jobs with these."""

PUBLISH_LATEST_MODEL_SQL = """
SELECT MODEL_NAME, LATEST_MODEL_ID FROM (
  SELECT MODEL_NAME, MODEL_ID AS LATEST_MODEL_ID,
         row_number() OVER (PARTITION BY MODEL_NAME ORDER BY VERSION DESC, CREATED_AT DESC, MODEL_ID DESC) AS rn
  FROM model_history WHERE VERSION IS NOT NULL)
WHERE rn = 1
"""

RESOLVE_LATEST_MODEL_SQL = """
SELECT DISTINCT MODEL_NAME, LATEST_MODEL_ID FROM model_pointer WHERE MODEL_NAME = 'Readmission'
"""

MODELS_BY_NAME_SQL = "SELECT * FROM model_history WHERE MODEL_NAME = 'Readmission'"

POINTER_DRIFT_CHECK_SQL = f"""
WITH p AS (SELECT DISTINCT MODEL_NAME, LATEST_MODEL_ID AS pointer_id FROM model_pointer),
l AS ({PUBLISH_LATEST_MODEL_SQL}),
v AS (SELECT MODEL_NAME, MODEL_ID, max(VERSION) AS pointer_version FROM model_history GROUP BY 1, 2)
SELECT p.MODEL_NAME, p.pointer_id, l.LATEST_MODEL_ID AS latest_id, v.pointer_version,
       l.LATEST_MODEL_ID IS NULL OR l.LATEST_MODEL_ID <> p.pointer_id AS stale
FROM p LEFT JOIN l ON p.MODEL_NAME = l.MODEL_NAME
LEFT JOIN v ON v.MODEL_NAME = p.MODEL_NAME AND v.MODEL_ID = p.pointer_id
"""

PUBLISH_PREDICTIONS_SQL = """
SELECT PATIENT_NUM, MODEL_ID, SCORED_AT, prediction, probability FROM (
  SELECT *, row_number() OVER (PARTITION BY PATIENT_NUM
                               ORDER BY SCORED_AT DESC, MODEL_ID DESC, probability DESC NULLS LAST,
                                        prediction DESC) AS rn
  FROM (SELECT DISTINCT PATIENT_NUM, MODEL_ID, SCORED_AT, prediction, probability FROM readmission_scores))
WHERE rn = 1
"""
