"""DuckDB SQL stating what the daily update returns for the default ``as_of``."""

from dailycast.plans.backfill_sql import ANNUAL_DIMENSION_CTE, CLEAN_DAILY_CTE, COUNT_LIST, feature_rows_cte
from dailycast.plans.feed_sql import ACCEPTED_FEED_CTE

NEW_ROWS_CTE = f"""{CLEAN_DAILY_CTE}, {ACCEPTED_FEED_CTE}, {ANNUAL_DIMENSION_CTE},
marks AS (SELECT shelter_id, max(date_of_census) AS mark FROM clean_daily GROUP BY shelter_id),
candidates AS (
    SELECT a.* FROM accepted_feed a LEFT JOIN marks m ON m.shelter_id = a.shelter_id
    WHERE a.date_of_census <= TIMESTAMP '2026-12-31' AND (m.mark IS NULL OR a.date_of_census > m.mark)
),
candidate_versions AS (SELECT DISTINCT shelter_id, date_of_census, {COUNT_LIST} FROM candidates),
new_rows AS (
    SELECT * FROM candidate_versions SEMI JOIN (
        SELECT shelter_id, date_of_census FROM candidate_versions GROUP BY ALL HAVING count(*) = 1
    ) k USING (shelter_id, date_of_census)
),
combined AS (
    SELECT shelter_id, date_of_census, {COUNT_LIST} FROM clean_daily
    UNION ALL SELECT shelter_id, date_of_census, {COUNT_LIST} FROM new_rows
)"""

DAILY_FEATURE_UPDATE_SQL = f"""WITH {NEW_ROWS_CTE}, {feature_rows_cte("combined")}
SELECT f.* FROM features f SEMI JOIN new_rows n USING (shelter_id, date_of_census)"""
