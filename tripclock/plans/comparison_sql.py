"""DuckDB reference queries for the :mod:`tripclock.plans.comparison` jobs that can be expressed in SQL."""

from tripclock.plans import common_sql as sql

_PREDICTIONS = (
    f"(SELECT *, prediction AS value FROM {sql.SCORES} WHERE isfinite(prediction))"
)

SCORE_SUMMARIES = " UNION ALL ".join(
    sql.summary_rows(
        "model", model, f"{model}_model_scores", "trip_duration, prediction"
    )
    for model in ("meter", "contest")
)

PREDICTION_BOX_PLOTS = sql.box_plot(_PREDICTIONS, "model")

OUTLYING_PREDICTIONS = f"""
SELECT DISTINCT model, trip_id, trip_duration, prediction,
       CASE WHEN value < low_fence THEN 'low' ELSE 'high' END AS side
FROM {sql.with_fences(_PREDICTIONS, "model")} WHERE value < low_fence OR value > high_fence"""

PAIRED_PREDICTIONS = """
SELECT trip_id, meter.trip_duration, meter.prediction AS prediction_meter, contest.prediction AS prediction_contest,
       meter.trip_duration IS NOT DISTINCT FROM contest.trip_duration AS same_label
FROM (SELECT DISTINCT * FROM meter_model_scores) AS meter
JOIN (SELECT DISTINCT * FROM contest_model_scores) AS contest USING (trip_id)"""

SCATTER_CELLS = f"""
SELECT floor(prediction_meter / 20)::INT AS x_bin, floor(prediction_contest / 20)::INT AS y_bin, count(*) AS trips
FROM ({PAIRED_PREDICTIONS})
WHERE prediction_meter BETWEEN 0 AND 2000 AND prediction_contest BETWEEN 0 AND 2000 GROUP BY ALL"""

ERROR_METRICS = f"""
SELECT model, count(prediction) AS n, avg((trip_duration - prediction) ** 2) AS mse, sqrt(mse) AS rmse,
       1 - mse / nullif(var_pop(trip_duration), 0) AS r2, avg(abs(trip_duration - prediction)) AS mae,
       avg((prediction - mean_duration) ** 2) AS explained_variance
FROM (VALUES ('meter'), ('contest')) AS models(model)
LEFT JOIN (SELECT *, avg(trip_duration) OVER (PARTITION BY model) AS mean_duration FROM {sql.USABLE_SCORES})
USING (model) GROUP BY model"""

CALIBRATION_BINS = f"""
SELECT model,
       CASE WHEN prediction < 0 THEN -1 WHEN prediction >= 3600 THEN 36 ELSE floor(prediction / 100)::INT END AS bin,
       count(*) AS n, avg(prediction) AS mean_prediction, avg(trip_duration) AS mean_duration,
       avg(abs(trip_duration - prediction)) AS mae
FROM {sql.USABLE_SCORES} GROUP BY ALL"""
