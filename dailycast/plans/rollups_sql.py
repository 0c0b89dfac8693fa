"""DuckDB SQL stating what the borough and provider roll-ups return."""

from dailycast.plans.backfill_sql import CLEAN_DAILY_CTE
from dailycast.plans.feed_sql import UPSERTED_DAILY_CTE

_JOINED = CLEAN_DAILY_CTE + r""",
roster AS (
    SELECT shelter_id, lower(regexp_replace(borough, '^\s+|\s+$', '', 'g')) AS borough, provider_code
    FROM shelters
),
joined AS (SELECT c.*, r.borough, r.provider_code FROM clean_daily c JOIN roster r USING (shelter_id))"""

_TOTALS = """CAST(sum(total_children_in_shelter) AS BIGINT) AS children,
    CAST(sum(total_individuals_in_shelter) AS BIGINT) AS individuals,
    count(*) AS n_shelters"""

BOROUGH_DAILY_ROLLUP_SQL = f"""WITH {_JOINED}
SELECT 'borough' AS level, borough, date_of_census, {_TOTALS} FROM joined GROUP BY borough, date_of_census
UNION ALL
SELECT 'city' AS level, NULL AS borough, date_of_census, {_TOTALS} FROM joined GROUP BY date_of_census"""

PROVIDER_DAILY_TOTALS_SQL = f"""WITH {_JOINED}
SELECT provider_code, date_of_census, {_TOTALS} FROM joined GROUP BY provider_code, date_of_census"""


def _all_totals(daily: str) -> str:
    return f"""SELECT CASE grouping(borough) WHEN 1 THEN 'city' ELSE 'borough' END AS level, borough, date_of_census, {_TOTALS}
    FROM {daily} JOIN (
        SELECT shelter_id, lower(regexp_replace(borough, '^\\s+|\\s+$', '', 'g')) AS borough FROM shelters
    ) r USING (shelter_id)
    GROUP BY GROUPING SETS ((borough, date_of_census), (date_of_census))"""


ROLLUP_REFRESH_SQL = f"""WITH {UPSERTED_DAILY_CTE},
earlier AS ({_all_totals("clean_daily")}),
updated AS ({_all_totals("upserted")})
SELECT u.level, u.borough, u.date_of_census, e.children AS children_before, u.children,
    e.individuals AS individuals_before, u.individuals, e.n_shelters AS n_shelters_before, u.n_shelters
FROM updated u LEFT JOIN earlier e
    ON u.level = e.level AND u.borough IS NOT DISTINCT FROM e.borough AND u.date_of_census = e.date_of_census
WHERE e.level IS NULL OR (u.children, u.individuals, u.n_shelters)
    IS DISTINCT FROM (e.children, e.individuals, e.n_shelters)"""
