"""DuckDB SQL stating what the prediction-log reports return."""

from dailycast.plans.backfill_sql import CLEAN_DAILY_CTE

# The log with its timestamps as UTC wall-clock values.
LOG_CTE = """
log AS (
    SELECT shelter_id, timezone('UTC', date_of_census) AS date_of_census, predicted_children_in_shelter,
        total_children_in_shelter, model_version, timezone('UTC', logged_at) AS logged_at
    FROM prediction_log
),
scored AS (SELECT DISTINCT * FROM log WHERE total_children_in_shelter IS NOT NULL)"""

_ERR = "CAST(predicted_children_in_shelter - total_children_in_shelter AS DOUBLE)"

PREDICTION_ERROR_METRICS_SQL = f"""WITH {LOG_CTE}
SELECT model_version, count(*) AS n, avg({_ERR} * {_ERR}) AS mse, sqrt(avg({_ERR} * {_ERR})) AS rmse,
    avg(abs({_ERR})) AS mae, avg({_ERR}) AS bias
FROM scored GROUP BY ROLLUP (model_version)"""

PREDICTION_ACCURACY_BY_MONTH_SQL = f"""WITH {LOG_CTE}
SELECT model_version, CAST(date_trunc('month', date_of_census) AS DATE) AS month, count(*) AS n,
    avg(abs({_ERR})) AS mae, sqrt(avg({_ERR} * {_ERR})) AS rmse,
    avg(CASE WHEN total_children_in_shelter <> 0 THEN abs({_ERR}) / total_children_in_shelter END) AS mape
FROM scored GROUP BY ALL"""

LARGEST_PREDICTION_ERRORS_SQL = f"""WITH {LOG_CTE}
SELECT model_version, CAST(rank AS INTEGER) AS rank, shelter_id, date_of_census, logged_at,
    predicted_children_in_shelter, total_children_in_shelter, abs_error
FROM (
    SELECT *, row_number() OVER (PARTITION BY model_version
        ORDER BY abs_error DESC, shelter_id, date_of_census, logged_at) AS rank
    FROM (SELECT *, abs(predicted_children_in_shelter - total_children_in_shelter) AS abs_error FROM scored)
) WHERE rank <= 10"""

MODEL_VERSION_COMPARISON_SQL = f"""WITH {LOG_CTE},
latest AS (
    SELECT shelter_id, date_of_census, model_version, {_ERR} AS e
    FROM log WHERE total_children_in_shelter IS NOT NULL AND model_version IN (1, 2)
    QUALIFY row_number() OVER (PARTITION BY shelter_id, date_of_census, model_version
        ORDER BY logged_at DESC, predicted_children_in_shelter DESC, total_children_in_shelter DESC) = 1
),
paired AS (
    SELECT a.e AS e1, b.e AS e2 FROM latest a JOIN latest b
        ON a.shelter_id = b.shelter_id AND a.date_of_census = b.date_of_census
    WHERE a.model_version = 1 AND b.model_version = 2
)
SELECT count(*) AS n_days, avg(abs(e1)) AS mae_v1, avg(abs(e2)) AS mae_v2,
    sqrt(avg(e1 * e1)) AS rmse_v1, sqrt(avg(e2 * e2)) AS rmse_v2,
    count(*) FILTER (WHERE abs(e2) < abs(e1)) AS n_v2_better
FROM paired"""

DEDUPED_LOG_CTE = LOG_CTE + """,
deduped AS (
    SELECT shelter_id, date_of_census, predicted_children_in_shelter, total_children_in_shelter,
        model_version, logged_at, n_logged
    FROM (
        SELECT *, count(*) OVER (PARTITION BY shelter_id, date_of_census) AS n_logged,
            row_number() OVER (PARTITION BY shelter_id, date_of_census
                ORDER BY logged_at DESC, model_version DESC, predicted_children_in_shelter DESC,
                    total_children_in_shelter DESC NULLS LAST) AS rn
        FROM log
    ) WHERE rn = 1
)"""

PREDICTION_LOG_DEDUPE_SQL = f"WITH {DEDUPED_LOG_CTE}\nSELECT * FROM deduped"

PREDICTION_HISTORY_SQL = f"""WITH {LOG_CTE}
SELECT row_number() OVER (ORDER BY shelter_id, date_of_census, logged_at, predicted_children_in_shelter,
        total_children_in_shelter ASC NULLS FIRST) AS position,
    shelter_id, date_of_census AS date, predicted_children_in_shelter AS Predicted,
    total_children_in_shelter AS Actual, logged_at
FROM log"""

PREDICTED_VS_ACTUAL_BY_BOROUGH_SQL = rf"""WITH {DEDUPED_LOG_CTE},
roster AS (SELECT shelter_id, lower(regexp_replace(borough, '^\s+|\s+$', '', 'g')) AS borough FROM shelters)
SELECT r.borough, d.date_of_census, CAST(sum(d.predicted_children_in_shelter) AS BIGINT) AS predicted,
    CAST(sum(d.total_children_in_shelter) AS BIGINT) AS actual, count(*) AS n_shelters,
    count(*) FILTER (WHERE d.total_children_in_shelter IS NULL) AS n_missing_actual
FROM deduped d JOIN roster r USING (shelter_id) GROUP BY r.borough, d.date_of_census"""

PREDICTION_COVERAGE_SQL = f"""WITH {CLEAN_DAILY_CTE}, {LOG_CTE},
span AS (SELECT min(date_of_census) AS lo, max(date_of_census) AS hi FROM log),
census_days AS (
    SELECT shelter_id, date_of_census FROM clean_daily, span WHERE date_of_census BETWEEN lo AND hi
),
logged_days AS (SELECT DISTINCT shelter_id, date_of_census FROM log),
both_days AS (
    SELECT coalesce(c.shelter_id, l.shelter_id) AS shelter_id,
        coalesce(c.date_of_census, l.date_of_census) AS date_of_census,
        c.shelter_id IS NOT NULL AS in_census, l.shelter_id IS NOT NULL AS in_log
    FROM census_days c FULL JOIN logged_days l
        ON c.shelter_id = l.shelter_id AND c.date_of_census = l.date_of_census
)
SELECT shelter_id, CAST(date_trunc('month', date_of_census) AS DATE) AS month,
    count(*) FILTER (WHERE in_census) AS n_census_days, count(*) FILTER (WHERE in_log) AS n_predicted_days,
    count(*) FILTER (WHERE in_census AND NOT in_log) AS n_unpredicted,
    count(*) FILTER (WHERE in_log AND NOT in_census) AS n_unobserved
FROM both_days GROUP BY ALL"""

PREDICTION_ACTUALS_FILL_SQL = f"""WITH {CLEAN_DAILY_CTE}, {LOG_CTE}
SELECT l.shelter_id, l.date_of_census, l.predicted_children_in_shelter,
    coalesce(l.total_children_in_shelter, c.total_children_in_shelter) AS total_children_in_shelter,
    l.model_version, l.logged_at,
    l.total_children_in_shelter IS NULL AND c.total_children_in_shelter IS NOT NULL AS filled
FROM log l LEFT JOIN clean_daily c ON c.shelter_id = l.shelter_id AND c.date_of_census = l.date_of_census"""

# The newest row per shelter without display formatting (what the forecast stream keeps).
LATEST_FORECAST_ROWS_SQL = f"""WITH {LOG_CTE}
SELECT shelter_id, date_of_census, predicted_children_in_shelter AS predicted_children
FROM log
QUALIFY row_number() OVER (PARTITION BY shelter_id
    ORDER BY date_of_census DESC, logged_at DESC, predicted_children_in_shelter DESC) = 1"""

FORECAST_COMPARISON_TABLE_SQL = f"""WITH {LOG_CTE}
SELECT shelter_id, date_of_census AS date, 'Predicted' AS "Type",
    predicted_children_in_shelter AS "Children Count" FROM log
UNION ALL
SELECT shelter_id, date_of_census AS date, 'Actual' AS "Type",
    total_children_in_shelter AS "Children Count" FROM log"""
