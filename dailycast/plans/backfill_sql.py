"""DuckDB SQL stating what the backfill jobs return, over the raw tables registered as views.

Used by the tests as an independent statement of each result. Timestamps
are produced as UTC wall-clock values.
"""

COUNT_LIST = (
    "total_adults_in_shelter, total_children_in_shelter, total_individuals_in_shelter, "
    "single_adult_men_in_shelter, single_adult_women_in_shelter, "
    "families_with_children_in_shelter, adult_families_in_shelter"
)

# Census rows with their day parsed by the three accepted forms (NULL otherwise).
PARSED_CENSUS_CTE = r"""
parsed_census AS (
    SELECT *,
        CASE
            WHEN regexp_matches(date_of_census, '^\d{2}/\d{2}/\d{4}$')
                THEN try_strptime(date_of_census, '%m/%d/%Y')
            WHEN regexp_matches(date_of_census, '^\d{4}-\d{2}-\d{2}$')
                THEN try_strptime(date_of_census, '%Y-%m-%d')
            WHEN regexp_matches(date_of_census, '^\d{4}-\d{2}-\d{2}T00:00:00\.000$')
                THEN try_strptime(substr(date_of_census, 1, 10), '%Y-%m-%d')
        END AS census_day
    FROM shelter_census
)"""

# One row per (shelter, day) whose distinct count tuples number exactly one.
CLEAN_DAILY_CTE = PARSED_CENSUS_CTE + f""",
census_versions AS (
    SELECT DISTINCT shelter_id, census_day, {COUNT_LIST}
    FROM parsed_census WHERE census_day IS NOT NULL
),
agreed_keys AS (
    SELECT shelter_id, census_day FROM census_versions GROUP BY ALL HAVING count(*) = 1
),
clean_daily AS (
    SELECT v.shelter_id, CAST(v.census_day AS TIMESTAMP) AS date_of_census, {COUNT_LIST}
    FROM census_versions v SEMI JOIN agreed_keys k USING (shelter_id, census_day)
)"""

CLEAN_DAILY_ROWS_SQL = f"WITH {CLEAN_DAILY_CTE}\nSELECT * FROM clean_daily"

# Forecast text read as a number; NULL, empty and N/A are missing.
_VALUE = """CASE WHEN replace(replace(forecast_value, '"', ''), ',', '') IN ('', 'N/A') THEN NULL
              ELSE CAST(replace(replace(forecast_value, '"', ''), ',', '') AS DOUBLE) END"""

ANNUAL_DIMENSION_CTE = f"""
indicator_means AS (
    SELECT reference_year, economic_indicator, avg(value) AS mean_value
    FROM (
        SELECT reference_year, economic_indicator, {_VALUE} AS value
        FROM econ_forecasts
        WHERE economic_indicator IN ('U.S. Nonfarm Employment', 'City Average Wage Rate',
            'City Personal Income', 'City Real Gross Product', 'U.S. Consumer Price Index - All Items')
    ) WHERE value IS NOT NULL
    GROUP BY ALL
),
annual AS (
    SELECT CAST(reference_year AS INTEGER) AS join_year,
        max(mean_value) FILTER (WHERE economic_indicator = 'City Average Wage Rate') AS city_average_wage_rate,
        max(mean_value) FILTER (WHERE economic_indicator = 'City Personal Income') AS city_personal_income,
        max(mean_value) FILTER (WHERE economic_indicator = 'City Real Gross Product') AS city_real_gross_product,
        max(mean_value) FILTER (WHERE economic_indicator = 'U.S. Consumer Price Index - All Items')
            AS u_s_consumer_price_index_all_items
    FROM indicator_means GROUP BY reference_year
)"""

ANNUAL_DIMENSION_SQL = f"WITH {ANNUAL_DIMENSION_CTE}\nSELECT * FROM annual"

INDICATOR_LIST = (
    "city_average_wage_rate, city_personal_income, city_real_gross_product, u_s_consumer_price_index_all_items"
)

def feature_rows_cte(source: str, keys: str = "shelter_id") -> str:
    """CTEs ``all_features`` and ``features`` over the daily rows of CTE ``source`` (needs ``annual``)."""
    partition = f"PARTITION BY s.{keys} " if keys else ""
    key_select = f"s.{keys}, " if keys else ""
    return f"""
all_features AS (
    SELECT {key_select}s.date_of_census,
        total_adults_in_shelter, single_adult_men_in_shelter, single_adult_women_in_shelter,
        families_with_children_in_shelter, total_children_in_shelter,
        {INDICATOR_LIST},
        CAST(year(s.date_of_census) AS INTEGER) AS year,
        CAST(month(s.date_of_census) AS INTEGER) AS month,
        CAST(isodow(s.date_of_census) - 1 AS INTEGER) AS day_of_week,
        CAST(isodow(s.date_of_census) >= 6 AS INTEGER) AS is_weekend,
        CAST(lag(total_children_in_shelter, 1) OVER w AS DOUBLE) AS children_lag_1,
        CAST(lag(total_children_in_shelter, 7) OVER w AS DOUBLE) AS children_lag_7,
        CAST(lag(total_adults_in_shelter, 1) OVER w AS DOUBLE) AS total_adults_in_shelter_lag_1,
        CAST(lag(single_adult_men_in_shelter, 1) OVER w AS DOUBLE) AS single_adult_men_in_shelter_lag_1,
        CAST(lag(single_adult_women_in_shelter, 1) OVER w AS DOUBLE) AS single_adult_women_in_shelter_lag_1,
        CAST(lag(families_with_children_in_shelter, 1) OVER w AS DOUBLE)
            AS families_with_children_in_shelter_lag_1
    FROM {source} s LEFT JOIN annual a ON a.join_year = year(s.date_of_census)
    WINDOW w AS ({partition}ORDER BY s.date_of_census)
),
features AS (
    SELECT * FROM all_features WHERE COLUMNS(*) IS NOT NULL
)"""


# Every clean row with its features (all_features), and the complete ones (features).
ALL_FEATURE_ROWS_CTE = CLEAN_DAILY_CTE + "," + ANNUAL_DIMENSION_CTE + "," + feature_rows_cte("clean_daily")

FEATURE_ROWS_SQL = f"WITH {ALL_FEATURE_ROWS_CTE}\nSELECT * FROM features"

# Complete feature rows whose indicators are the means of what was published by each day.
POINT_IN_TIME_FEATURE_ROWS_SQL = f"""WITH {ALL_FEATURE_ROWS_CTE},
published AS (
    SELECT reference_year, forecast_date, economic_indicator, {_VALUE} AS value FROM econ_forecasts
    WHERE economic_indicator IN ('City Average Wage Rate', 'City Personal Income', 'City Real Gross Product',
        'U.S. Consumer Price Index - All Items')
),
known AS (
    SELECT d.day,
        avg(value) FILTER (WHERE economic_indicator = 'City Average Wage Rate') AS wage,
        avg(value) FILTER (WHERE economic_indicator = 'City Personal Income') AS income,
        avg(value) FILTER (WHERE economic_indicator = 'City Real Gross Product') AS product,
        avg(value) FILTER (WHERE economic_indicator = 'U.S. Consumer Price Index - All Items') AS prices
    FROM (SELECT DISTINCT date_of_census AS day FROM clean_daily) d
    JOIN published p ON p.reference_year = year(d.day) AND p.forecast_date <= d.day
    GROUP BY d.day
)
SELECT f.* REPLACE (k.wage AS city_average_wage_rate, k.income AS city_personal_income,
    k.product AS city_real_gross_product, k.prices AS u_s_consumer_price_index_all_items)
FROM features f JOIN known k ON k.day = f.date_of_census
WHERE k.wage + k.income + k.product + k.prices IS NOT NULL"""
