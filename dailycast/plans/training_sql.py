"""DuckDB SQL stating what the holdout split, the baselines and the feature vectors return."""

from dailycast.plans.backfill_sql import ALL_FEATURE_ROWS_CTE

# Feature rows numbered per shelter; the last ceil(n / 5) rows of n are the test side.
SPLIT_CTE = ALL_FEATURE_ROWS_CTE + """,
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY shelter_id ORDER BY date_of_census) AS row_in_series,
        count(*) OVER (PARTITION BY shelter_id) AS n_in_series
    FROM features
),
split_rows AS (
    SELECT *, CASE WHEN row_in_series > n_in_series - (n_in_series + 4) // 5 THEN 'test' ELSE 'train' END AS split
    FROM numbered
)"""

HOLDOUT_SPLIT_SQL = f"""WITH {SPLIT_CTE}
SELECT shelter_id, date_of_census, row_in_series, n_in_series, split FROM split_rows"""

SPLIT_ROW_COUNTS_SQL = f"""WITH {SPLIT_CTE}
SELECT shelter_id, count(*) AS n_rows, count(*) FILTER (WHERE split = 'train') AS n_train,
    count(*) FILTER (WHERE split = 'test') AS n_test
FROM split_rows GROUP BY ROLLUP (shelter_id)"""

FEATURE_VECTORS_SQL = f"""WITH {ALL_FEATURE_ROWS_CTE}
SELECT shelter_id, date_of_census,
    [city_average_wage_rate, city_personal_income, city_real_gross_product, u_s_consumer_price_index_all_items,
     CAST(year AS DOUBLE), CAST(month AS DOUBLE), CAST(day_of_week AS DOUBLE), CAST(is_weekend AS DOUBLE),
     children_lag_1, children_lag_7, total_adults_in_shelter_lag_1, single_adult_men_in_shelter_lag_1,
     single_adult_women_in_shelter_lag_1, families_with_children_in_shelter_lag_1] AS features,
    CAST(total_children_in_shelter AS DOUBLE) AS label
FROM features"""

_PERSISTENCE_ERR = "(children_lag_1 - total_children_in_shelter)"

PERSISTENCE_BASELINE_SQL = f"""WITH {SPLIT_CTE}
SELECT shelter_id, count(*) AS n_test, avg({_PERSISTENCE_ERR} * {_PERSISTENCE_ERR}) AS mse,
    sqrt(avg({_PERSISTENCE_ERR} * {_PERSISTENCE_ERR})) AS rmse, avg(abs({_PERSISTENCE_ERR})) AS mae
FROM split_rows WHERE split = 'test' GROUP BY ROLLUP (shelter_id)"""

MEAN_BASELINE_SQL = f"""WITH {SPLIT_CTE},
train_mean AS (SELECT avg(total_children_in_shelter) AS m FROM split_rows WHERE split = 'train'),
errors AS (SELECT m, m - total_children_in_shelter AS e FROM split_rows, train_mean WHERE split = 'test')
SELECT any_value(m) AS train_mean, count(*) AS n_test, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse,
    avg(abs(e)) AS mae
FROM errors"""
