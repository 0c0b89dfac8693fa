"""DuckDB SQL stating what the feed jobs return (raw tables registered as views)."""

from dailycast.plans.backfill_sql import ANNUAL_DIMENSION_CTE, CLEAN_DAILY_CTE, COUNT_LIST, feature_rows_cte

COUNTS = COUNT_LIST.split(", ")

_FEED_DAY_RE = r"^(\d{4}-\d{2}-\d{2})(?:T(\d{2}:\d{2}:\d{2})(?:\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$"


def _cleaned(c: str) -> str:
    return f"replace(replace({c}, ',', ''), '\"', '')"


def _count_value(c: str) -> str:
    x = _cleaned(c)
    return (
        rf"CASE WHEN regexp_matches({x}, '^-?\d+(\.0+)?$') "
        rf"THEN TRY_CAST(regexp_extract({x}, '^(-?\d+)', 1) AS BIGINT) END"
    )


def _count_missing(c: str) -> str:
    return f"({c} IS NULL OR {_cleaned(c)} IN ('', 'N/A'))"


_DAY = rf"""CASE WHEN regexp_matches(date_of_census, '{_FEED_DAY_RE}') THEN date_trunc('day',
    try_strptime(regexp_extract(date_of_census, '{_FEED_DAY_RE}', 1) || ' '
        || coalesce(nullif(regexp_extract(date_of_census, '{_FEED_DAY_RE}', 2), ''), '00:00:00'),
        '%Y-%m-%d %H:%M:%S')
    - CASE WHEN regexp_extract(date_of_census, '{_FEED_DAY_RE}', 3) IN ('', 'Z') THEN INTERVAL 0 MINUTE
        ELSE (CASE WHEN substr(regexp_extract(date_of_census, '{_FEED_DAY_RE}', 3), 1, 1) = '-' THEN -1 ELSE 1 END)
            * (CAST(substr(regexp_extract(date_of_census, '{_FEED_DAY_RE}', 3), 2, 2) AS INTEGER) * 60
               + CAST(substr(regexp_extract(date_of_census, '{_FEED_DAY_RE}', 3), 5, 2) AS INTEGER))
            * INTERVAL 1 MINUTE END) END"""

_SID = r"""CASE WHEN regexp_matches(regexp_replace(shelter_id, '^\s+|\s+$', '', 'g'), '^\d+$')
    THEN TRY_CAST(regexp_replace(shelter_id, '^\s+|\s+$', '', 'g') AS BIGINT) END"""

_BAD_COUNTS = " + ".join(
    f"CAST(NOT {_count_missing(c)} AND ({_count_value(c)}) IS NULL AS INTEGER)" for c in COUNTS
)

# Feed records typed, one per record_key, with the number of unreadable counts.
TYPED_FEED_CTE = f"""
typed_feed AS (
    SELECT record_key, {_SID} AS shelter_id, {_DAY} AS date_of_census,
        {", ".join(f"{_count_value(c)} AS {c}" for c in COUNTS)},
        {_BAD_COUNTS} AS count_errors,
        timezone('UTC', fetched_at) AS fetched_at
    FROM (SELECT DISTINCT * FROM census_feed)
)"""

ACCEPTED_FEED_CTE = TYPED_FEED_CTE + f""",
accepted_feed AS (
    SELECT record_key, shelter_id, date_of_census, {COUNT_LIST}, fetched_at FROM typed_feed
    WHERE shelter_id IS NOT NULL AND date_of_census IS NOT NULL AND count_errors = 0
)"""

FEED_INGEST_VALIDATE_SQL = f"WITH {ACCEPTED_FEED_CTE}\nSELECT * FROM accepted_feed"

FEED_COUNTS_LENIENT_SQL = f"""WITH {TYPED_FEED_CTE}
SELECT record_key, shelter_id, date_of_census, {COUNT_LIST}, CAST(count_errors AS INTEGER) AS count_errors, fetched_at
FROM typed_feed WHERE shelter_id IS NOT NULL AND date_of_census IS NOT NULL"""

FEED_LATENESS_REPORT_SQL = f"""WITH {ACCEPTED_FEED_CTE}
SELECT CAST(fetched_at AS DATE) AS fetched_day, count(*) AS n_records,
    count(*) FILTER (WHERE date_diff('day', CAST(date_of_census AS DATE), CAST(fetched_at AS DATE)) > 1) AS n_late,
    CAST(max(date_diff('day', CAST(date_of_census AS DATE), CAST(fetched_at AS DATE))) AS INTEGER) AS max_lag_days
FROM accepted_feed GROUP BY 1"""

FEED_CONFLICT_REPORT_SQL = f"""WITH {ACCEPTED_FEED_CTE},
versions AS (
    SELECT shelter_id, date_of_census, count(*) AS n_versions
    FROM (SELECT DISTINCT shelter_id, date_of_census, {COUNT_LIST} FROM accepted_feed) GROUP BY ALL
)
SELECT a.shelter_id, a.date_of_census, count(*) AS n_records, any_value(v.n_versions) AS n_versions,
    any_value(v.n_versions) > 1 AS conflict, min(a.fetched_at) AS first_fetched, max(a.fetched_at) AS last_fetched
FROM accepted_feed a JOIN versions v ON v.shelter_id = a.shelter_id AND v.date_of_census = a.date_of_census
GROUP BY a.shelter_id, a.date_of_census HAVING count(*) > 1"""

_MARKS = f"""{CLEAN_DAILY_CTE}, {ACCEPTED_FEED_CTE},
marks AS (SELECT shelter_id, max(date_of_census) AS mark FROM clean_daily GROUP BY shelter_id)"""

HIGH_WATER_MARKS_SQL = f"""WITH {_MARKS},
per_shelter AS (
    SELECT a.shelter_id,
        count(*) FILTER (WHERE m.mark IS NULL OR a.date_of_census > m.mark) AS n_new,
        count(*) FILTER (WHERE m.mark IS NOT NULL AND a.date_of_census <= m.mark) AS n_skipped
    FROM accepted_feed a LEFT JOIN marks m ON m.shelter_id = a.shelter_id GROUP BY a.shelter_id
)
SELECT coalesce(m.shelter_id, p.shelter_id) AS shelter_id, m.mark,
    coalesce(p.n_new, 0) AS n_new, coalesce(p.n_skipped, 0) AS n_skipped
FROM marks m FULL JOIN per_shelter p ON p.shelter_id = m.shelter_id"""

_DIFFERS = " OR ".join(f"a.{c} IS DISTINCT FROM s.{c}" for c in COUNTS)

SKIPPED_RESTATEMENTS_SQL = f"""WITH {_MARKS}
SELECT a.record_key, a.shelter_id, a.date_of_census, a.total_children_in_shelter AS feed_children,
    s.total_children_in_shelter AS stored_children, s.shelter_id IS NOT NULL AS stored,
    (s.shelter_id IS NULL OR {_DIFFERS}) AS differs
FROM accepted_feed a JOIN marks m ON m.shelter_id = a.shelter_id AND a.date_of_census <= m.mark
LEFT JOIN clean_daily s ON s.shelter_id = a.shelter_id AND s.date_of_census = a.date_of_census"""

STALLED_SERIES_SQL = f"""WITH {CLEAN_DAILY_CTE}, {ACCEPTED_FEED_CTE},
seen AS (
    SELECT shelter_id, max(date_of_census) AS last_day FROM (
        SELECT shelter_id, date_of_census FROM clean_daily
        UNION ALL SELECT shelter_id, date_of_census FROM accepted_feed
    ) WHERE date_of_census <= TIMESTAMP '2026-12-31' GROUP BY shelter_id
)
SELECT s.shelter_id, n.last_day,
    CAST(date_diff('day', CAST(n.last_day AS DATE), DATE '2026-12-31') AS INTEGER) AS days_behind
FROM shelters s LEFT JOIN seen n ON n.shelter_id = s.shelter_id
WHERE s.opened_on <= DATE '2026-12-31' AND (s.closed_on IS NULL OR s.closed_on > DATE '2026-12-31')
    AND (n.last_day IS NULL OR date_diff('day', CAST(n.last_day AS DATE), DATE '2026-12-31') > 3)"""

UPSERTED_DAILY_CTE = f"""{CLEAN_DAILY_CTE}, {ACCEPTED_FEED_CTE},
batch_versions AS (SELECT DISTINCT shelter_id, date_of_census, {COUNT_LIST} FROM accepted_feed),
batch AS (
    SELECT * FROM batch_versions SEMI JOIN (
        SELECT shelter_id, date_of_census FROM batch_versions GROUP BY ALL HAVING count(*) = 1
    ) k USING (shelter_id, date_of_census)
),
upserted AS (
    SELECT shelter_id, date_of_census, {COUNT_LIST} FROM clean_daily
        ANTI JOIN batch USING (shelter_id, date_of_census)
    UNION ALL
    SELECT shelter_id, date_of_census, {COUNT_LIST} FROM batch
)"""

DAILY_TABLE_UPSERT_SQL = f"WITH {UPSERTED_DAILY_CTE}\nSELECT * FROM upserted"

# Feature rows of the daily table after the batch: what a refreshed feature table holds.
REFRESHED_FEATURES_SQL = (
    f"WITH {UPSERTED_DAILY_CTE}, {ANNUAL_DIMENSION_CTE}, {feature_rows_cte('upserted')}\nSELECT * FROM features"
)

# Totals of each census day over each shelter's last record fetched within three days after the day's end.
ARRIVAL_TOTALS_SQL = f"""WITH {ACCEPTED_FEED_CTE},
judged AS (SELECT *, fetched_at <= date_of_census + INTERVAL 4 DAYS AS on_time FROM accepted_feed),
last_on_time AS (
    SELECT * FROM judged WHERE on_time
    QUALIFY row_number() OVER (PARTITION BY shelter_id, date_of_census ORDER BY fetched_at DESC, record_key DESC) = 1
),
totals AS (
    SELECT date_of_census, sum(total_children_in_shelter) AS children, sum(total_individuals_in_shelter) AS individuals,
        count(*) AS n_shelters
    FROM last_on_time GROUP BY date_of_census
),
records AS (
    SELECT date_of_census, count(*) FILTER (on_time) AS n_records, count(*) FILTER (NOT on_time) AS n_late
    FROM judged GROUP BY date_of_census
)
SELECT r.date_of_census, CAST(t.children AS BIGINT) AS children, CAST(t.individuals AS BIGINT) AS individuals,
    coalesce(t.n_shelters, 0) AS n_shelters, r.n_records, r.n_late
FROM records r LEFT JOIN totals t USING (date_of_census)"""

# Shelters that delivered no day later than all before for over 36 hours of the feed's time.
STALL_ALERTS_SQL = f"""WITH {_MARKS},
first_arrivals AS (
    SELECT shelter_id, date_of_census, min(fetched_at) AS since FROM accepted_feed GROUP BY ALL
),
judged AS (
    SELECT a.shelter_id, a.last_day, a.since, greatest(m.mark, max(a.last_day) OVER (
        PARTITION BY a.shelter_id ORDER BY a.since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS highest
    FROM (SELECT shelter_id, since, max(date_of_census) AS last_day FROM first_arrivals GROUP BY ALL) a
    LEFT JOIN marks m ON m.shelter_id = a.shelter_id
),
advances AS (
    SELECT shelter_id, last_day, since, lead(since) OVER (PARTITION BY shelter_id ORDER BY since) AS resumed_at
    FROM judged WHERE highest IS NULL OR last_day > highest
)
SELECT shelter_id, last_day, since AS stalled_since, since + INTERVAL 36 HOURS AS alert_at, resumed_at
FROM advances
WHERE coalesce(resumed_at, (SELECT max(fetched_at) FROM accepted_feed)) > since + INTERVAL 36 HOURS"""
