"""DuckDB SQL stating what the data-quality reports return."""

from dailycast.plans.backfill_sql import CLEAN_DAILY_CTE, COUNT_LIST, PARSED_CENSUS_CTE

CENSUS_DUPLICATE_REPORT_SQL = f"""WITH {PARSED_CENSUS_CTE},
dated AS (SELECT * FROM parsed_census WHERE census_day IS NOT NULL),
versions AS (
    SELECT shelter_id, census_day, count(*) AS n_versions
    FROM (SELECT DISTINCT shelter_id, census_day, {COUNT_LIST} FROM dated) GROUP BY ALL
)
SELECT d.shelter_id, CAST(d.census_day AS TIMESTAMP) AS date_of_census, count(*) AS n_rows,
    count(DISTINCT d.record_id) AS n_record_ids, any_value(v.n_versions) AS n_versions,
    any_value(v.n_versions) > 1 AS conflict
FROM dated d JOIN versions v ON v.shelter_id = d.shelter_id AND v.census_day = d.census_day
GROUP BY d.shelter_id, d.census_day HAVING count(*) > 1"""

CENSUS_QUARANTINE_SUMMARY_SQL = f"""WITH {CLEAN_DAILY_CTE},
conflict_keys AS (SELECT shelter_id, census_day FROM census_versions GROUP BY ALL HAVING count(*) > 1),
rejected AS (
    SELECT shelter_id, census_day, 'bad_date' AS reason FROM parsed_census WHERE census_day IS NULL
    UNION ALL
    SELECT p.shelter_id, p.census_day, 'conflict' AS reason
    FROM parsed_census p SEMI JOIN conflict_keys k USING (shelter_id, census_day)
)
SELECT r.reason, count(j.reason) AS n_rows, count(DISTINCT j.shelter_id) AS n_shelters,
    CASE WHEN r.reason = 'conflict'
        THEN count(DISTINCT CAST(j.shelter_id AS VARCHAR) || '|' || CAST(j.census_day AS VARCHAR)) END AS n_keys
FROM (VALUES ('bad_date'), ('conflict')) r(reason) LEFT JOIN rejected j ON j.reason = r.reason
GROUP BY r.reason"""

LATE_LOAD_REPORT_SQL = f"""WITH {PARSED_CENSUS_CTE},
delays AS (
    SELECT CAST(date_trunc('month', census_day) AS DATE) AS month,
        epoch_us(loaded_at) - epoch_us(census_day) AS delay
    FROM parsed_census WHERE census_day IS NOT NULL
)
SELECT month, count(*) AS n_rows, count(*) FILTER (WHERE delay >= 2 * 86400000000) AS n_late,
    CAST(floor(max(delay) / 86400000000.0) AS INTEGER) AS max_delay_days
FROM delays GROUP BY month"""

INDICATOR_YEAR_STATS_SQL = """WITH vals AS (
    SELECT reference_year, economic_indicator, forecast_date,
        CASE WHEN replace(replace(forecast_value, '"', ''), ',', '') IN ('', 'N/A') THEN NULL
             ELSE TRY_CAST(replace(replace(forecast_value, '"', ''), ',', '') AS DOUBLE) END AS value
    FROM econ_forecasts
)
SELECT reference_year, economic_indicator, count(value) AS n_values, count(*) - count(value) AS n_missing,
    avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
    min(forecast_date) AS first_published, max(forecast_date) AS last_published
FROM vals GROUP BY reference_year, economic_indicator"""

INDICATOR_LABEL_SANITIZE_SQL = """WITH labels AS (
    SELECT economic_indicator, regexp_replace(lower(economic_indicator), '[ ._-]+', '_', 'g') AS column_name
    FROM (SELECT DISTINCT economic_indicator FROM econ_forecasts)
)
SELECT economic_indicator, column_name, count(*) OVER (PARTITION BY column_name) > 1 AS collides FROM labels"""

CENSUS_OUTLIER_REPORT_SQL = f"""WITH {CLEAN_DAILY_CTE},
judged AS (
    SELECT shelter_id, date_of_census, total_children_in_shelter,
        median(total_children_in_shelter) OVER (
            PARTITION BY shelter_id ORDER BY date_of_census
            ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING EXCLUDE CURRENT ROW
        ) AS neighbour_median
    FROM clean_daily
)
SELECT * FROM judged
WHERE total_children_in_shelter < 0
    OR (neighbour_median > 0 AND total_children_in_shelter >= 5 * neighbour_median)"""
