"""The queries restated in DuckDB SQL, as an independent check of their results.

Each constant is a complete statement over views named like the tables (``subscribers``,
``catalogue``, ``watch_log``, ``search_log``). The tests run it next to the Spark query on
the same Parquet files and compare rows. The SQL follows the definitions, not the Spark
plans: windows rank duplicates, joins enrich, and CASE chains classify. Run it with the
DuckDB session time zone set to UTC.
"""

from __future__ import annotations

_WATCH_COLUMNS = "event_id, customer_id, content_id, session_id, event_ts, device, watched_minutes, ingest_ts, event_date"
_SEARCH_COLUMNS = "search_id, customer_id, query, result_content_id, clicked, search_ts, device, ingest_ts, event_date"

# Deduplication, enrichment, classification, marts and stage counts, as CTEs.
_BASE = f"""
watch_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_date, event_id
        ORDER BY ingest_ts DESC NULLS LAST, customer_id ASC NULLS LAST, content_id ASC NULLS LAST,
                 session_id ASC NULLS LAST, event_ts ASC NULLS LAST, device ASC NULLS LAST,
                 watched_minutes ASC NULLS LAST) AS rn
    FROM watch_log),
watch_dedup AS (
    SELECT {_WATCH_COLUMNS} FROM watch_ranked WHERE event_id IS NULL OR rn = 1),
watch_classified AS (
    SELECT d.*, s.plan_type, s.region, c.title, c.category, c.duration_minutes,
        CASE WHEN s.customer_id IS NULL THEN 'unknown_customer'
             WHEN c.content_id IS NULL THEN 'unknown_content'
             WHEN d.watched_minutes <= 0 THEN 'non_positive_watch_duration'
             WHEN d.watched_minutes > c.duration_minutes * 1.25 THEN 'watch_duration_exceeds_tolerance'
             WHEN d.event_id IS NULL OR d.session_id IS NULL OR d.event_ts IS NULL
                  OR d.ingest_ts IS NULL OR d.watched_minutes IS NULL THEN 'missing_required_field'
        END AS rejection_reason
    FROM watch_dedup d
    LEFT JOIN subscribers s ON d.customer_id = s.customer_id
    LEFT JOIN catalogue c ON d.content_id = c.content_id),
watch_accepted AS (
    SELECT * EXCLUDE (rejection_reason),
           least(watched_minutes / duration_minutes, 1.0) AS completion_ratio
    FROM watch_classified WHERE rejection_reason IS NULL),
watch_quarantine AS (SELECT * FROM watch_classified WHERE rejection_reason IS NOT NULL),
search_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_date, search_id
        ORDER BY ingest_ts DESC NULLS LAST, customer_id ASC NULLS LAST, query ASC NULLS LAST,
                 result_content_id ASC NULLS LAST, clicked ASC NULLS LAST, search_ts ASC NULLS LAST,
                 device ASC NULLS LAST) AS rn
    FROM search_log),
search_dedup AS (
    SELECT {_SEARCH_COLUMNS} FROM search_ranked WHERE search_id IS NULL OR rn = 1),
search_classified AS (
    SELECT d.*, s.plan_type, s.region, c.category AS result_category,
        CASE WHEN s.customer_id IS NULL THEN 'unknown_customer'
             WHEN trim(coalesce(d.query, ''), ' ') = '' THEN 'empty_query'
             WHEN d.clicked AND c.category IS NULL THEN 'clicked_result_not_found'
             WHEN d.search_id IS NULL OR d.search_ts IS NULL THEN 'missing_required_field'
        END AS rejection_reason
    FROM search_dedup d
    LEFT JOIN subscribers s ON d.customer_id = s.customer_id
    LEFT JOIN catalogue c ON d.result_content_id = c.content_id),
search_accepted AS (SELECT * EXCLUDE (rejection_reason) FROM search_classified WHERE rejection_reason IS NULL),
search_quarantine AS (SELECT * FROM search_classified WHERE rejection_reason IS NOT NULL),
content_kpis AS (
    SELECT event_date, content_id, title, category,
           count(*) AS views,
           count(DISTINCT customer_id) AS unique_viewers,
           round(sum(watched_minutes)::DECIMAL(38,10), 2)::DOUBLE AS watch_minutes,
           round(avg(completion_ratio)::DECIMAL(38,10), 4)::DOUBLE AS completion_rate
    FROM watch_accepted GROUP BY event_date, content_id, title, category),
search_norm AS (SELECT *, lower(trim(query, ' ')) AS norm_query FROM search_accepted),
search_trends AS (
    SELECT event_date, norm_query AS query, result_category,
           count(*) AS searches,
           sum(clicked::INTEGER)::BIGINT AS clicks,
           round(avg(clicked::DOUBLE)::DECIMAL(38,10), 4)::DOUBLE AS click_through_rate
    FROM search_norm GROUP BY event_date, norm_query, result_category),
monthly_search_trends AS (
    SELECT strftime(search_ts AT TIME ZONE 'UTC', '%Y-%m') AS month, norm_query AS query,
           count(*) AS searches, sum(clicked::INTEGER)::BIGINT AS clicks
    FROM search_norm GROUP BY 1, 2),
category_minutes AS (
    SELECT customer_id, category, sum(watched_minutes) AS category_watch_minutes
    FROM watch_accepted GROUP BY customer_id, category),
favorite_category AS (
    SELECT customer_id, category AS favorite_category FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id
            ORDER BY category_watch_minutes::DECIMAL(38,10) DESC, category ASC NULLS LAST) AS rn
        FROM category_minutes) WHERE rn = 1),
watch_summary AS (
    SELECT customer_id, count(*) AS view_events,
           count(DISTINCT session_id) AS sessions,
           count(DISTINCT content_id) AS unique_titles,
           round(sum(watched_minutes)::DECIMAL(38,10), 2)::DOUBLE AS watch_minutes,
           round(avg(completion_ratio)::DECIMAL(38,10), 4)::DOUBLE AS avg_completion_rate,
           max(event_ts) AS last_watch_at
    FROM watch_accepted GROUP BY customer_id),
search_summary AS (
    SELECT customer_id, count(*) AS searches,
           count(*) FILTER (WHERE clicked) AS search_clicks,
           max(search_ts) AS last_search_at
    FROM search_accepted GROUP BY customer_id),
customer_profile AS (
    SELECT u.customer_id, u.full_name, u.plan_type, u.contract_months, u.monthly_fee_usd, u.region,
           u.signup_date, u.status,
           coalesce(w.view_events, 0) AS view_events,
           coalesce(w.sessions, 0) AS sessions,
           coalesce(w.unique_titles, 0) AS unique_titles,
           coalesce(w.watch_minutes, 0.0) AS watch_minutes,
           coalesce(w.avg_completion_rate, 0.0) AS avg_completion_rate,
           w.last_watch_at,
           coalesce(s.searches, 0) AS searches,
           coalesce(s.search_clicks, 0) AS search_clicks,
           s.last_search_at,
           CASE WHEN w.customer_id IS NULL THEN 'No activity' ELSE f.favorite_category END AS favorite_category,
           CASE WHEN coalesce(w.watch_minutes, 0.0) >= 500 THEN 'Power viewer'
                WHEN coalesce(w.watch_minutes, 0.0) >= 120 THEN 'Regular viewer'
                ELSE 'Light viewer' END AS engagement_segment
    FROM subscribers u
    LEFT JOIN watch_summary w ON u.customer_id = w.customer_id
    LEFT JOIN search_summary s ON u.customer_id = s.customer_id
    LEFT JOIN favorite_category f ON u.customer_id = f.customer_id),
watch_raw_days AS (
    SELECT event_date, sum(n) AS raw,
           sum(CASE WHEN event_id IS NOT NULL THEN n - 1 ELSE 0 END) AS duplicates
    FROM (SELECT event_date, event_id, count(*) AS n FROM watch_log GROUP BY event_date, event_id)
    GROUP BY event_date),
search_raw_days AS (
    SELECT event_date, sum(n) AS raw,
           sum(CASE WHEN search_id IS NOT NULL THEN n - 1 ELSE 0 END) AS duplicates
    FROM (SELECT event_date, search_id, count(*) AS n FROM search_log GROUP BY event_date, search_id)
    GROUP BY event_date),
watch_outcomes AS (
    SELECT event_date, count(*) AS deduplicated,
           count(*) FILTER (WHERE rejection_reason IS NULL) AS accepted,
           count(*) FILTER (WHERE rejection_reason IS NOT NULL) AS quarantined
    FROM watch_classified GROUP BY event_date),
search_outcomes AS (
    SELECT event_date, count(*) AS deduplicated,
           count(*) FILTER (WHERE rejection_reason IS NULL) AS accepted,
           count(*) FILTER (WHERE rejection_reason IS NOT NULL) AS quarantined
    FROM search_classified GROUP BY event_date),
stage_counts AS (
    SELECT r.event_date, 'watch' AS dataset, r.raw::BIGINT AS raw,
           coalesce(o.deduplicated, 0)::BIGINT AS deduplicated, r.duplicates::BIGINT AS duplicates,
           coalesce(o.accepted, 0)::BIGINT AS accepted, coalesce(o.quarantined, 0)::BIGINT AS quarantined
    FROM watch_raw_days r LEFT JOIN watch_outcomes o ON r.event_date = o.event_date
    UNION ALL
    SELECT r.event_date, 'search', r.raw::BIGINT, coalesce(o.deduplicated, 0)::BIGINT, r.duplicates::BIGINT,
           coalesce(o.accepted, 0)::BIGINT, coalesce(o.quarantined, 0)::BIGINT
    FROM search_raw_days r LEFT JOIN search_outcomes o ON r.event_date = o.event_date),
first_delivery_day AS (
    SELECT min(event_date) AS day FROM (SELECT event_date FROM watch_log UNION ALL SELECT event_date FROM search_log))
"""


def with_cleansed_ctes(select: str) -> str:
    """A statement whose CTEs define the cleansed frames, marts and stage counts."""
    return "WITH " + _BASE.strip() + "\n" + select.strip()


def _momentum(values_cte: str, key: str) -> str:
    return with_cleansed_ctes(
        f"""
, vals AS ({values_cte}),
bounds AS (SELECT min(month) AS lo, max(month) AS hi FROM vals),
spine AS (
    SELECT strftime(d, '%Y-%m') AS month, row_number() OVER (ORDER BY d) AS i
    FROM bounds, generate_series(strptime(lo || '-01', '%Y-%m-%d'), strptime(hi || '-01', '%Y-%m-%d'), INTERVAL 1 MONTH) t(d)),
grid AS (SELECT k.{key}, s.month, s.i FROM (SELECT DISTINCT {key} FROM vals) k CROSS JOIN spine s),
filled AS (
    SELECT g.month, g.{key}, g.i, coalesce(v.value, 0.0)::DOUBLE AS value
    FROM grid g LEFT JOIN vals v ON g.month = v.month AND g.{key} IS NOT DISTINCT FROM v.{key}),
lagged AS (SELECT *, lag(value) OVER (PARTITION BY {key} ORDER BY i) AS previous FROM filled)
SELECT month, {key}, value, previous, value - previous AS change,
       CASE WHEN previous IS NULL OR previous = 0 THEN NULL ELSE (value - previous) / previous END AS pct
FROM lagged
"""
    )


def _segments(key: str) -> str:
    return with_cleansed_ctes(
        f"""
SELECT {key}, count(*) AS customers, count(*) FILTER (WHERE view_events > 0) AS active_customers,
       sum(watch_minutes) AS watch_minutes
FROM customer_profile GROUP BY {key}
"""
    )


def _stage_rows_for(day_condition: str) -> str:
    return with_cleansed_ctes(f"SELECT * FROM stage_counts WHERE {day_condition}")


WATCH_DEDUP = with_cleansed_ctes("SELECT * FROM watch_dedup")
SEARCH_DEDUP = with_cleansed_ctes("SELECT * FROM search_dedup")
WATCH_ACCEPTED = with_cleansed_ctes("SELECT * FROM watch_accepted")
WATCH_QUARANTINE = with_cleansed_ctes("SELECT * FROM watch_quarantine")
SEARCH_ACCEPTED = with_cleansed_ctes("SELECT * FROM search_accepted")
SEARCH_QUARANTINE = with_cleansed_ctes("SELECT * FROM search_quarantine")
CONTENT_KPIS = with_cleansed_ctes("SELECT * FROM content_kpis")
SEARCH_TRENDS = with_cleansed_ctes("SELECT * FROM search_trends")
MONTHLY_SEARCH_TRENDS = with_cleansed_ctes("SELECT * FROM monthly_search_trends")
CUSTOMER_PROFILE = with_cleansed_ctes("SELECT * FROM customer_profile")
CATEGORY_MINUTES = with_cleansed_ctes("SELECT * FROM category_minutes")
FAVORITE_CATEGORY = with_cleansed_ctes("SELECT * FROM favorite_category")
WATCH_SUMMARY = with_cleansed_ctes("SELECT * FROM watch_summary")
SEARCH_SUMMARY = with_cleansed_ctes("SELECT * FROM search_summary")
STAGE_COUNTS = with_cleansed_ctes("SELECT * FROM stage_counts")

REQUIRED_FIELD_QUARANTINE = with_cleansed_ctes(
    """
SELECT 'watch' AS dataset, event_date, event_id AS id,
       list_filter([CASE WHEN event_id IS NULL THEN 'event_id' END,
                    CASE WHEN customer_id IS NULL THEN 'customer_id' END,
                    CASE WHEN content_id IS NULL THEN 'content_id' END,
                    CASE WHEN session_id IS NULL THEN 'session_id' END,
                    CASE WHEN event_ts IS NULL THEN 'event_ts' END,
                    CASE WHEN watched_minutes IS NULL THEN 'watched_minutes' END,
                    CASE WHEN ingest_ts IS NULL THEN 'ingest_ts' END], lambda x: x IS NOT NULL) AS missing
FROM watch_quarantine WHERE rejection_reason = 'missing_required_field'
UNION ALL
SELECT 'search', event_date, search_id,
       list_filter([CASE WHEN search_id IS NULL THEN 'search_id' END,
                    CASE WHEN customer_id IS NULL THEN 'customer_id' END,
                    CASE WHEN query IS NULL THEN 'query' END,
                    CASE WHEN search_ts IS NULL THEN 'search_ts' END], lambda x: x IS NOT NULL)
FROM search_quarantine WHERE rejection_reason = 'missing_required_field'
"""
)

REDELIVERED_EVENT_IDS = with_cleansed_ctes(
    """
SELECT 'watch' AS dataset, event_id AS id, count(DISTINCT event_date) AS days,
       min(event_date) AS first_day, max(event_date) AS last_day
FROM watch_log WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(DISTINCT event_date) >= 2
UNION ALL
SELECT 'search', search_id, count(DISTINCT event_date), min(event_date), max(event_date)
FROM search_log WHERE search_id IS NOT NULL GROUP BY search_id HAVING count(DISTINCT event_date) >= 2
"""
)

QUALITY_CHECKS = with_cleansed_ctes(
    """
SELECT 'watch_reconciles' AS "check", coalesce(bool_and(raw = deduplicated + duplicates), true) AS passed
FROM stage_counts WHERE dataset = 'watch'
UNION ALL SELECT 'search_reconciles', coalesce(bool_and(raw = deduplicated + duplicates), true)
FROM stage_counts WHERE dataset = 'search'
UNION ALL SELECT 'watch_classification_reconciles', coalesce(bool_and(deduplicated = accepted + quarantined), true)
FROM stage_counts WHERE dataset = 'watch'
UNION ALL SELECT 'search_classification_reconciles', coalesce(bool_and(deduplicated = accepted + quarantined), true)
FROM stage_counts WHERE dataset = 'search'
UNION ALL SELECT 'customer_snapshot_nonempty', (SELECT count(*) > 0 FROM customer_profile)
UNION ALL SELECT 'content_mart_nonempty', (SELECT count(*) > 0 FROM content_kpis)
UNION ALL SELECT 'search_mart_nonempty', (SELECT count(*) > 0 FROM search_trends)
UNION ALL SELECT 'monthly_search_mart_nonempty', (SELECT count(*) > 0 FROM monthly_search_trends)
"""
)

QUARANTINE_TRIAGE = with_cleansed_ctes(
    """
SELECT 'watch' AS dataset, event_date, rejection_reason, count(*) AS rows
FROM watch_quarantine GROUP BY event_date, rejection_reason
UNION ALL
SELECT 'search', event_date, rejection_reason, count(*) FROM search_quarantine GROUP BY event_date, rejection_reason
"""
)

UNKNOWN_REFERENCE_KEYS = with_cleansed_ctes(
    """
SELECT 'watch' AS dataset, rejection_reason,
       CASE rejection_reason WHEN 'unknown_customer' THEN customer_id ELSE content_id END AS key,
       count(*) AS rows, min(event_date) AS first_day, max(event_date) AS last_day
FROM watch_quarantine WHERE rejection_reason IN ('unknown_customer', 'unknown_content')
GROUP BY 1, 2, 3
UNION ALL
SELECT 'search', rejection_reason,
       CASE rejection_reason WHEN 'unknown_customer' THEN customer_id ELSE result_content_id END,
       count(*), min(event_date), max(event_date)
FROM search_quarantine WHERE rejection_reason IN ('unknown_customer', 'clicked_result_not_found')
GROUP BY 1, 2, 3
"""
)

LATE_ARRIVAL_PROFILE = with_cleansed_ctes(
    """
SELECT 'watch' AS dataset, event_date,
       (event_date - CAST(event_ts AT TIME ZONE 'UTC' AS DATE))::INTEGER AS lag_days,
       count(*) AS rows,
       count(*) FILTER (WHERE strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m') <> strftime(event_date, '%Y-%m')) AS other_month
FROM watch_accepted GROUP BY 1, 2, 3
UNION ALL
SELECT 'search', event_date,
       (event_date - CAST(search_ts AT TIME ZONE 'UTC' AS DATE))::INTEGER,
       count(*),
       count(*) FILTER (WHERE strftime(search_ts AT TIME ZONE 'UTC', '%Y-%m') <> strftime(event_date, '%Y-%m'))
FROM search_accepted GROUP BY 1, 2, 3
"""
)

QUERY_SPELLING_VARIANTS = with_cleansed_ctes(
    "SELECT norm_query AS query, query AS raw_query, count(*) AS searches FROM search_norm GROUP BY norm_query, query"
)

MART_RECONCILIATION = with_cleansed_ctes(
    """
SELECT invariant, left_total::BIGINT AS left_total, right_total::BIGINT AS right_total,
       left_total = right_total AS holds
FROM (
    SELECT 'kpi_views' AS invariant, (SELECT coalesce(sum(views), 0) FROM content_kpis) AS left_total,
           (SELECT count(*) FROM watch_accepted) AS right_total
    UNION ALL SELECT 'profile_views', (SELECT coalesce(sum(view_events), 0) FROM customer_profile),
           (SELECT count(*) FROM watch_accepted)
    UNION ALL SELECT 'daily_vs_monthly_searches', (SELECT coalesce(sum(searches), 0) FROM search_trends),
           (SELECT coalesce(sum(searches), 0) FROM monthly_search_trends)
    UNION ALL SELECT 'trend_searches', (SELECT coalesce(sum(searches), 0) FROM search_trends),
           (SELECT count(*) FROM search_accepted)
    UNION ALL SELECT 'profile_searches', (SELECT coalesce(sum(searches), 0) FROM customer_profile),
           (SELECT count(*) FROM search_accepted)
    UNION ALL SELECT 'daily_vs_monthly_clicks', (SELECT coalesce(sum(clicks), 0) FROM search_trends),
           (SELECT coalesce(sum(clicks), 0) FROM monthly_search_trends))
"""
)

CONTENT_MEASURES = with_cleansed_ctes(
    """
SELECT category, sum(views)::BIGINT AS total_views, sum(unique_viewers)::BIGINT AS unique_viewers,
       sum(watch_minutes) / 60 AS watch_hours, avg(completion_rate) AS completion_rate
FROM content_kpis GROUP BY category
"""
)

CUSTOMER_MEASURES = with_cleansed_ctes(
    """
SELECT region, count(*) AS customers, count(*) FILTER (WHERE view_events > 0) AS active_customers
FROM customer_profile GROUP BY region
"""
)

SEARCH_MEASURES = with_cleansed_ctes(
    """
SELECT event_date, sum(searches)::BIGINT AS searches, sum(clicks)::BIGINT AS search_clicks,
       CASE WHEN sum(searches) = 0 THEN NULL ELSE sum(clicks)::DOUBLE / sum(searches) END AS search_ctr
FROM search_trends GROUP BY event_date
"""
)

CATEGORY_WATCH_SHARE = with_cleansed_ctes(
    """
SELECT category, sum(watch_minutes) AS watch_minutes,
       sum(watch_minutes) / (SELECT sum(watch_minutes) FROM content_kpis) AS share
FROM content_kpis GROUP BY category
"""
)

TOP_TITLES_BY_MINUTES = with_cleansed_ctes(
    """
SELECT row_number() OVER (ORDER BY watch_minutes DESC, content_id)::INTEGER AS rank,
       content_id, title, category, watch_minutes
FROM (SELECT content_id, any_value(title) AS title, any_value(category) AS category,
             sum(watch_minutes) AS watch_minutes
      FROM content_kpis GROUP BY content_id)
ORDER BY watch_minutes DESC, content_id LIMIT 10
"""
)

DAILY_WATCH_HOURS = with_cleansed_ctes(
    "SELECT event_date, sum(watch_minutes) / 60 AS watch_hours, sum(views)::BIGINT AS views FROM content_kpis GROUP BY event_date"
)

TITLE_COMPLETION_SCATTER = with_cleansed_ctes(
    """
SELECT content_id, any_value(title) AS title, any_value(category) AS category,
       sum(views)::BIGINT AS views, avg(completion_rate) AS completion_rate
FROM content_kpis GROUP BY content_id
"""
)

PLAN_CONTRACT_SEGMENTS = _segments("plan_type, contract_months")
ENGAGEMENT_SEGMENTS = _segments("engagement_segment")
FAVORITE_CATEGORY_SEGMENTS = _segments("favorite_category")
REGION_SEGMENTS = _segments("region")

TOP_QUERIES = with_cleansed_ctes(
    """
SELECT row_number() OVER (ORDER BY searches DESC, query)::INTEGER AS rank, query, searches, clicks
FROM (SELECT query, sum(searches)::BIGINT AS searches, coalesce(sum(clicks), 0)::BIGINT AS clicks
      FROM search_trends GROUP BY query)
ORDER BY searches DESC, query LIMIT 20
"""
)

ZERO_RESULT_QUERIES = with_cleansed_ctes(
    """
SELECT query, sum(searches)::BIGINT AS searches,
       sum(CASE WHEN result_category IS NULL THEN searches ELSE 0 END)::BIGINT AS no_result_searches,
       sum(CASE WHEN result_category IS NULL THEN searches ELSE 0 END)::DOUBLE / sum(searches) AS share
FROM search_trends GROUP BY query
"""
)

MONTHLY_QUERY_SHIFT = _momentum(
    "SELECT month, query, sum(searches)::DOUBLE AS value FROM monthly_search_trends GROUP BY month, query", "query"
)
TITLE_MOMENTUM = _momentum(
    "SELECT strftime(event_date, '%Y-%m') AS month, content_id, sum(watch_minutes) AS value FROM content_kpis GROUP BY 1, 2",
    "content_id",
)
CATEGORY_MOMENTUM = _momentum(
    "SELECT strftime(event_date, '%Y-%m') AS month, category, sum(watch_minutes) AS value FROM content_kpis GROUP BY 1, 2",
    "category",
)

DEVICE_ENGAGEMENT = with_cleansed_ctes(
    """
SELECT event_date, device, count(*) AS views, count(DISTINCT customer_id) AS viewers,
       round(sum(watched_minutes)::DECIMAL(38,10), 2)::DOUBLE AS watch_minutes,
       round(avg(completion_ratio)::DECIMAL(38,10), 4)::DOUBLE AS completion_rate
FROM watch_accepted GROUP BY event_date, device
"""
)

DAILY_NEW_VIEWERS = with_cleansed_ctes(
    """
SELECT event_date, new_viewers, sum(new_viewers) OVER (ORDER BY event_date)::BIGINT AS total_viewers
FROM (SELECT event_date, count(*) AS new_viewers
      FROM (SELECT customer_id, min(event_date) AS event_date FROM watch_accepted GROUP BY customer_id)
      GROUP BY event_date)
"""
)

BRONZE_LANDING = """
SELECT event_date, 'watch' AS dataset, count(*) AS rows FROM watch_log GROUP BY event_date
UNION ALL
SELECT event_date, 'search', count(*) FROM search_log GROUP BY event_date
"""

_MART_COLUMNS = {
    "customer_profile": "customer_id,full_name,plan_type,contract_months,monthly_fee_usd,region,signup_date,status,"
    "view_events,sessions,unique_titles,watch_minutes,avg_completion_rate,last_watch_at,searches,search_clicks,"
    "last_search_at,favorite_category,engagement_segment",
    "content_kpis": "event_date,content_id,title,category,views,unique_viewers,watch_minutes,completion_rate",
    "search_trends": "event_date,query,result_category,searches,clicks,click_through_rate",
    "monthly_search_trends": "month,query,searches,clicks",
}

GATED_GOLD_PUBLICATION = with_cleansed_ctes(
    "\nUNION ALL\n".join(
        f"SELECT '{mart}' AS mart, (SELECT count(*) FROM {mart}) AS rows, true AS published" for mart in _MART_COLUMNS
    )
)

MART_CSV_EXPORT = with_cleansed_ctes(
    "\nUNION ALL\n".join(
        f"SELECT '{mart}' AS mart, (SELECT count(*) FROM {mart}) AS rows, '{header}' AS header"
        for mart, header in _MART_COLUMNS.items()
    )
)

MASTER_DATA_VIOLATIONS = """
WITH keyed AS (
    SELECT 'subscribers' AS master, customer_id AS key,
           (customer_id IS NULL OR plan_type IS NULL OR contract_months IS NULL OR region IS NULL
            OR signup_date IS NULL) AS incomplete
    FROM subscribers
    UNION ALL
    SELECT 'catalogue', content_id,
           (content_id IS NULL OR title IS NULL OR category IS NULL OR duration_minutes IS NULL)
    FROM catalogue),
per_key AS (
    SELECT master, key, count(*) AS n, count(*) FILTER (WHERE incomplete) AS m FROM keyed GROUP BY master, key)
SELECT master, key, 'repeated_key' AS violation, n AS rows FROM per_key WHERE key IS NOT NULL AND n > 1
UNION ALL
SELECT master, key, 'missing_required_field', m FROM per_key WHERE m > 0
"""

MASTER_DATA_LOAD = """
SELECT 'subscribers' AS master, count(*) AS rows FROM subscribers
UNION ALL SELECT 'catalogue', count(*) FROM catalogue
"""

# Load jobs return the stage counts of the days they loaded.
FIRST_DAY_STAGE_COUNTS = _stage_rows_for("event_date = (SELECT day FROM first_delivery_day)")
FIRST_THREE_DAYS_STAGE_COUNTS = _stage_rows_for(
    "event_date BETWEEN (SELECT day FROM first_delivery_day) AND (SELECT day FROM first_delivery_day) + 2"
)
FIRST_WEEK_STAGE_COUNTS = _stage_rows_for(
    "event_date BETWEEN (SELECT day FROM first_delivery_day) AND (SELECT day FROM first_delivery_day) + 6"
)

RELATED_TITLES = with_cleansed_ctes(
    """
, watched AS (SELECT DISTINCT customer_id, content_id FROM watch_accepted),
sizes AS (SELECT content_id, count(*) AS viewers FROM watched GROUP BY 1),
shared AS (
    SELECT a.content_id, b.content_id AS related_content_id, count(*) AS common_viewers
    FROM watched a JOIN watched b ON a.customer_id = b.customer_id AND a.content_id <> b.content_id GROUP BY 1, 2),
rated AS (
    SELECT s.*, common_viewers::DOUBLE / (x.viewers + y.viewers - common_viewers) AS similarity
    FROM shared s JOIN sizes x ON x.content_id = s.content_id JOIN sizes y ON y.content_id = s.related_content_id)
SELECT content_id, rank::INTEGER AS rank, related_content_id, common_viewers, similarity FROM (
    SELECT *, row_number() OVER (PARTITION BY content_id ORDER BY similarity DESC, related_content_id) AS rank FROM rated)
WHERE rank <= 10
"""
)

SEARCH_TO_WATCH_CONVERSION = with_cleansed_ctes(
    """
, clicks AS (
    SELECT norm_query AS query, EXISTS (
        SELECT 1 FROM watch_accepted w WHERE w.customer_id = s.customer_id AND w.content_id = s.result_content_id
        AND w.event_ts BETWEEN s.search_ts AND s.search_ts + INTERVAL 24 HOUR) AS converts
    FROM search_norm s WHERE clicked)
SELECT query, count(*) AS clicks, count(*) FILTER (converts) AS conversions,
       count(*) FILTER (converts) / count(*) AS conversion_rate
FROM clicks GROUP BY query
"""
)

CATALOGUE_GAPS = with_cleansed_ctes(
    r"""
, asked AS (
    SELECT norm_query AS query, count(*) AS searches, count(*) FILTER (result_category IS NULL) AS no_result_searches,
           list_distinct(regexp_extract_all(norm_query, '[\p{L}\p{M}\p{N}]+')) AS words
    FROM search_norm GROUP BY norm_query HAVING no_result_searches > 0),
titles AS (SELECT list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{N}]+')) AS words FROM catalogue)
SELECT query, searches, no_result_searches,
       (SELECT count(*) FROM titles t WHERE len(a.words) > 0 AND list_has_all(t.words, a.words)) AS matching_titles
FROM asked a
"""
)

TITLE_RETENTION = with_cleansed_ctes(
    """
, former AS (SELECT DISTINCT event_date + 1 AS event_date, content_id, customer_id FROM watch_accepted),
again AS (
    SELECT DISTINCT event_date, content_id, customer_id FROM watch_accepted w WHERE NOT EXISTS (
        SELECT 1 FROM watch_accepted d WHERE d.event_id = w.event_id AND d.event_date = w.event_date - 1))
SELECT f.event_date::DATE AS event_date, f.content_id, count(*) AS previous_viewers,
       count(a.customer_id) AS returning_viewers, count(a.customer_id) / count(*) AS retention
FROM former f LEFT JOIN again a USING (event_date, content_id, customer_id)
WHERE f.event_date IN (SELECT event_date FROM watch_log) GROUP BY 1, 2
"""
)

SESSION_ENGAGEMENT = with_cleansed_ctes(
    """
SELECT customer_id, session_id, device, count(DISTINCT content_id) AS titles, sum(watched_minutes) AS watch_minutes
FROM watch_accepted GROUP BY ALL
"""
)

BY_QUERY = {
    "related_titles": RELATED_TITLES,
    "search_to_watch_conversion": SEARCH_TO_WATCH_CONVERSION,
    "catalogue_gaps": CATALOGUE_GAPS,
    "title_retention": TITLE_RETENTION,
    "session_engagement": SESSION_ENGAGEMENT,
    "watch_dedup": WATCH_DEDUP,
    "search_dedup": SEARCH_DEDUP,
    "watch_accepted": WATCH_ACCEPTED,
    "watch_quarantine": WATCH_QUARANTINE,
    "search_accepted": SEARCH_ACCEPTED,
    "search_quarantine": SEARCH_QUARANTINE,
    "required_field_quarantine": REQUIRED_FIELD_QUARANTINE,
    "redelivered_event_ids": REDELIVERED_EVENT_IDS,
    "content_kpis": CONTENT_KPIS,
    "search_trends": SEARCH_TRENDS,
    "monthly_search_trends": MONTHLY_SEARCH_TRENDS,
    "customer_profile": CUSTOMER_PROFILE,
    "category_minutes": CATEGORY_MINUTES,
    "favorite_category": FAVORITE_CATEGORY,
    "watch_summary": WATCH_SUMMARY,
    "search_summary": SEARCH_SUMMARY,
    "stage_counts": STAGE_COUNTS,
    "quality_checks": QUALITY_CHECKS,
    "quarantine_triage": QUARANTINE_TRIAGE,
    "unknown_reference_keys": UNKNOWN_REFERENCE_KEYS,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE,
    "query_spelling_variants": QUERY_SPELLING_VARIANTS,
    "mart_reconciliation": MART_RECONCILIATION,
    "content_measures": CONTENT_MEASURES,
    "customer_measures": CUSTOMER_MEASURES,
    "search_measures": SEARCH_MEASURES,
    "category_watch_share": CATEGORY_WATCH_SHARE,
    "top_titles_by_minutes": TOP_TITLES_BY_MINUTES,
    "daily_watch_hours": DAILY_WATCH_HOURS,
    "title_completion_scatter": TITLE_COMPLETION_SCATTER,
    "plan_contract_segments": PLAN_CONTRACT_SEGMENTS,
    "engagement_segments": ENGAGEMENT_SEGMENTS,
    "favorite_category_segments": FAVORITE_CATEGORY_SEGMENTS,
    "region_segments": REGION_SEGMENTS,
    "top_queries": TOP_QUERIES,
    "zero_result_queries": ZERO_RESULT_QUERIES,
    "monthly_query_shift": MONTHLY_QUERY_SHIFT,
    "title_momentum": TITLE_MOMENTUM,
    "category_momentum": CATEGORY_MOMENTUM,
    "master_data_violations": MASTER_DATA_VIOLATIONS,
    "bronze_landing": BRONZE_LANDING,
    "device_engagement": DEVICE_ENGAGEMENT,
    "daily_new_viewers": DAILY_NEW_VIEWERS,
}
