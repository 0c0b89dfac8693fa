"""DuckDB SQL stating what the per-series jobs return (raw tables registered as views)."""

from dailycast.plans.backfill_sql import (
    ALL_FEATURE_ROWS_CTE,
    ANNUAL_DIMENSION_CTE,
    CLEAN_DAILY_CTE,
    INDICATOR_LIST,
    feature_rows_cte,
)

SERIES_ROW_LAGS_SQL = f"""WITH {CLEAN_DAILY_CTE}
SELECT shelter_id, date_of_census, total_children_in_shelter,
    CAST(lag(total_children_in_shelter, 1) OVER w AS DOUBLE) AS children_lag_1,
    CAST(lag(total_children_in_shelter, 7) OVER w AS DOUBLE) AS children_lag_7,
    CAST(lag(total_adults_in_shelter, 1) OVER w AS DOUBLE) AS total_adults_in_shelter_lag_1,
    CAST(lag(single_adult_men_in_shelter, 1) OVER w AS DOUBLE) AS single_adult_men_in_shelter_lag_1,
    CAST(lag(single_adult_women_in_shelter, 1) OVER w AS DOUBLE) AS single_adult_women_in_shelter_lag_1,
    CAST(lag(families_with_children_in_shelter, 1) OVER w AS DOUBLE) AS families_with_children_in_shelter_lag_1
FROM clean_daily
WINDOW w AS (PARTITION BY shelter_id ORDER BY date_of_census)"""

CALENDAR_DAY_LAGS_SQL = f"""WITH {CLEAN_DAILY_CTE},
row_back AS (
    SELECT shelter_id, date_of_census,
        lag(date_of_census, 7) OVER (PARTITION BY shelter_id ORDER BY date_of_census) AS prev_7
    FROM clean_daily
)
SELECT c.shelter_id, c.date_of_census,
    CAST(p1.total_children_in_shelter AS DOUBLE) AS children_lag_1d,
    CAST(p7.total_children_in_shelter AS DOUBLE) AS children_lag_7d,
    CAST(p1.total_adults_in_shelter AS DOUBLE) AS adults_lag_1d,
    CASE WHEN r.prev_7 IS NULL THEN NULL ELSE date_diff('day', r.prev_7, c.date_of_census) = 7 END
        AS row_lag_7_is_week
FROM clean_daily c
JOIN row_back r ON r.shelter_id = c.shelter_id AND r.date_of_census = c.date_of_census
LEFT JOIN clean_daily p1 ON p1.shelter_id = c.shelter_id AND p1.date_of_census = c.date_of_census - INTERVAL 1 DAY
LEFT JOIN clean_daily p7 ON p7.shelter_id = c.shelter_id AND p7.date_of_census = c.date_of_census - INTERVAL 7 DAY"""

ANNUAL_ENRICH_JOIN_SQL = f"""WITH {CLEAN_DAILY_CTE}, {ANNUAL_DIMENSION_CTE}
SELECT c.shelter_id, c.date_of_census, c.total_children_in_shelter, {INDICATOR_LIST}
FROM clean_daily c LEFT JOIN annual a ON a.join_year = year(c.date_of_census)"""

SERIES_SUMMARY_SQL = f"""WITH {CLEAN_DAILY_CTE}
SELECT shelter_id, min(date_of_census) AS first_day, max(date_of_census) AS last_day,
    count(*) AS n_days,
    CAST(date_diff('day', min(date_of_census), max(date_of_census)) + 1 - count(*) AS BIGINT) AS n_missing_days,
    count(*) FILTER (WHERE total_children_in_shelter IS NULL) AS n_null_children,
    avg(total_children_in_shelter) AS mean_children,
    min(total_children_in_shelter) AS min_children,
    max(total_children_in_shelter) AS max_children
FROM clean_daily GROUP BY shelter_id"""

SERIES_GAP_REPORT_SQL = f"""WITH {CLEAN_DAILY_CTE},
steps AS (
    SELECT shelter_id, date_of_census,
        lead(date_of_census) OVER (PARTITION BY shelter_id ORDER BY date_of_census) AS next_day
    FROM clean_daily
)
SELECT shelter_id, date_of_census + INTERVAL 1 DAY AS gap_start, next_day - INTERVAL 1 DAY AS gap_end,
    CAST(date_diff('day', date_of_census, next_day) - 1 AS BIGINT) AS gap_days
FROM steps WHERE date_diff('day', date_of_census, next_day) > 1"""

LAG_CALENDAR_MISMATCH_SQL = f"""WITH {ALL_FEATURE_ROWS_CTE},
prev AS (
    SELECT shelter_id, date_of_census,
        lag(date_of_census, 1) OVER w AS prev_1, lag(date_of_census, 7) OVER w AS prev_7
    FROM clean_daily WINDOW w AS (PARTITION BY shelter_id ORDER BY date_of_census)
)
SELECT f.shelter_id, count(*) AS n_feature_rows,
    count(*) FILTER (WHERE date_diff('day', p.prev_1, f.date_of_census) <> 1) AS n_lag1_not_yesterday,
    count(*) FILTER (WHERE date_diff('day', p.prev_7, f.date_of_census) <> 7) AS n_lag7_not_week
FROM features f JOIN prev p ON p.shelter_id = f.shelter_id AND p.date_of_census = f.date_of_census
GROUP BY f.shelter_id"""

FEATURE_ROW_LOSS_SQL = f"""WITH {ALL_FEATURE_ROWS_CTE},
tagged AS (
    SELECT a.shelter_id,
        CASE
            WHEN row_number() OVER (PARTITION BY a.shelter_id ORDER BY a.date_of_census) <= 7 THEN 'too_few_rows'
            WHEN a.city_average_wage_rate IS NULL OR a.city_personal_income IS NULL
                OR a.city_real_gross_product IS NULL OR a.u_s_consumer_price_index_all_items IS NULL
                THEN 'no_indicators'
            WHEN f.shelter_id IS NULL THEN 'null_value'
        END AS reason
    FROM all_features a
    LEFT JOIN features f ON f.shelter_id = a.shelter_id AND f.date_of_census = a.date_of_census
)
SELECT shelter_id, count(*) AS n_clean,
    count(*) FILTER (WHERE reason IS NULL) AS n_kept,
    count(*) FILTER (WHERE reason = 'too_few_rows') AS n_too_few_rows,
    count(*) FILTER (WHERE reason = 'no_indicators') AS n_no_indicators,
    count(*) FILTER (WHERE reason = 'null_value') AS n_null_value
FROM tagged GROUP BY shelter_id"""

INDICATOR_YEAR_COVERAGE_SQL = f"""WITH {CLEAN_DAILY_CTE}, {ANNUAL_DIMENSION_CTE},
years AS (SELECT CAST(year(date_of_census) AS INTEGER) AS year, count(*) AS n FROM clean_daily GROUP BY 1),
dim AS (
    SELECT join_year AS year,
        CAST(city_average_wage_rate IS NOT NULL AS INTEGER) + CAST(city_personal_income IS NOT NULL AS INTEGER)
        + CAST(city_real_gross_product IS NOT NULL AS INTEGER)
        + CAST(u_s_consumer_price_index_all_items IS NOT NULL AS INTEGER) AS n_ind
    FROM annual
)
SELECT CAST(coalesce(y.year, d.year) AS INTEGER) AS year, CAST(coalesce(y.n, 0) AS BIGINT) AS n_daily_rows,
    d.year IS NOT NULL AS in_dimension, CAST(coalesce(d.n_ind, 0) AS INTEGER) AS n_indicators
FROM years y FULL JOIN dim d ON y.year = d.year"""

LATEST_OBSERVATION_SQL = f"""WITH {CLEAN_DAILY_CTE}
SELECT shelter_id, date_of_census, total_children_in_shelter, total_individuals_in_shelter
FROM clean_daily
QUALIFY row_number() OVER (PARTITION BY shelter_id ORDER BY date_of_census DESC) = 1"""

CITYWIDE_DAILY_CTE = CLEAN_DAILY_CTE + """,
citywide AS (
    SELECT date_of_census, count(*) AS n_shelters,
        CAST(sum(total_adults_in_shelter) AS BIGINT) AS total_adults_in_shelter,
        CAST(sum(total_children_in_shelter) AS BIGINT) AS total_children_in_shelter,
        CAST(sum(total_individuals_in_shelter) AS BIGINT) AS total_individuals_in_shelter,
        CAST(sum(single_adult_men_in_shelter) AS BIGINT) AS single_adult_men_in_shelter,
        CAST(sum(single_adult_women_in_shelter) AS BIGINT) AS single_adult_women_in_shelter,
        CAST(sum(families_with_children_in_shelter) AS BIGINT) AS families_with_children_in_shelter,
        CAST(sum(adult_families_in_shelter) AS BIGINT) AS adult_families_in_shelter
    FROM clean_daily GROUP BY date_of_census
)"""

CITYWIDE_DAILY_SERIES_SQL = f"WITH {CITYWIDE_DAILY_CTE}\nSELECT * FROM citywide"

CITYWIDE_FEATURE_ROWS_SQL = (
    f"WITH {CITYWIDE_DAILY_CTE}, {ANNUAL_DIMENSION_CTE}, {feature_rows_cte('citywide', keys='')}\n"
    "SELECT * FROM features"
)
