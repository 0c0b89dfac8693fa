"""DuckDB SQL stating the census as known at an instant (raw tables registered as views)."""

from dailycast.plans.backfill_sql import COUNT_LIST, PARSED_CENSUS_CTE
from dailycast.plans.feed_sql import ACCEPTED_FEED_CTE

CENSUS_AS_KNOWN_ON_SQL = f"""
WITH {PARSED_CENSUS_CTE},
{ACCEPTED_FEED_CTE},
reported AS (
    SELECT shelter_id, CAST(census_day AS TIMESTAMP) AS day, timezone('UTC', loaded_at) AS since, {COUNT_LIST}
    FROM parsed_census WHERE census_day IS NOT NULL
    UNION
    SELECT shelter_id, date_of_census, fetched_at, {COUNT_LIST} FROM accepted_feed
),
agreed AS (
    SELECT *, ({COUNT_LIST}) AS counts FROM reported
    QUALIFY count(*) OVER (PARTITION BY shelter_id, day, since) = 1
),
numbered AS (
    SELECT *, row_number() OVER w AS n, lag(counts) OVER w AS earlier FROM agreed
    WINDOW w AS (PARTITION BY shelter_id, day ORDER BY since)
),
held AS (
    SELECT *, lead(since) OVER (PARTITION BY shelter_id, day ORDER BY since) AS until
    FROM numbered WHERE n = 1 OR counts IS DISTINCT FROM earlier
)
SELECT shelter_id, day AS date_of_census, {COUNT_LIST}, since AS known_since, until AS superseded_at
FROM held
WHERE since <= TIMESTAMP '2026-11-15' AND (until IS NULL OR until > TIMESTAMP '2026-11-15')
"""
