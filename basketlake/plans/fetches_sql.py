"""Reference SQL (DuckDB dialect) for the fetch log analytics in ``basketlake.plans.fetches``."""

# Feed named by a fetch URL: last path segment, query string and one trailing '/' removed.
FEED_OF_URL = ("split_part(regexp_replace(split_part(split_part(url, '?', 1), '#', 1), '/$', ''), '/', "
               "-1)")

_TAGGED = f"""tagged AS (SELECT *, {FEED_OF_URL} AS feed,
                  CASE WHEN status = 200 THEN 'ok' ELSE 'error' END AS outcome FROM fetch_log)"""

FEED_NAME_FROM_PATH_SQL = f"""WITH {_TAGGED}
SELECT fetch_id, url, feed, split_part(feed, '.', 1) AS dataset,
       'raw/' || split_part(feed, '.', 1) || '/page=' || CAST(page AS VARCHAR) AS raw_key
FROM tagged"""

FETCH_STATUS_SUMMARY_SQL = f"""WITH {_TAGGED}
SELECT feed, status, count(*) AS attempts, count(DISTINCT page) AS pages, CAST(sum(bytes) AS BIGINT) AS bytes,
       count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share
FROM tagged GROUP BY feed, status"""

FETCH_LATENCY_STATS_SQL = f"""WITH {_TAGGED},
ranked AS (
    SELECT feed, outcome, duration_ms,
           row_number() OVER (PARTITION BY feed, outcome ORDER BY duration_ms) AS r,
           count(duration_ms) OVER (PARTITION BY feed, outcome) AS n
    FROM tagged WHERE duration_ms IS NOT NULL)
SELECT g.feed, g.outcome, g.n,
       CAST(min(CASE WHEN r >= ceil(0.5 * ranked.n) THEN duration_ms END) AS INTEGER) AS p50_ms,
       CAST(min(CASE WHEN r >= ceil(0.95 * ranked.n) THEN duration_ms END) AS INTEGER) AS p95_ms,
       CAST(max(duration_ms) AS INTEGER) AS max_ms
FROM (SELECT feed, outcome, count(duration_ms) AS n FROM tagged GROUP BY feed, outcome) g
LEFT JOIN ranked ON g.feed = ranked.feed AND g.outcome = ranked.outcome
GROUP BY g.feed, g.outcome, g.n"""

RESUME_FEED_LANDING_SQL = f"""WITH {_TAGGED}
SELECT feed, page, count(*) AS attempts,
       arg_max(status, (fetched_at, fetch_id)) AS last_status,
       arg_max(fetched_at, (fetched_at, fetch_id)) AS last_fetched_at,
       arg_max(url, (fetched_at, fetch_id)) AS last_url,
       arg_max(error, (fetched_at, fetch_id)) AS last_error
FROM tagged GROUP BY feed, page HAVING count(*) FILTER (WHERE status = 200) = 0"""

FETCH_RETRY_OUTCOMES_SQL = f"""WITH {_TAGGED},
firsts AS (SELECT feed, page, min((fetched_at, fetch_id)) FILTER (WHERE status = 200) AS won FROM tagged GROUP BY ALL),
needed AS (
    SELECT f.feed, f.page, CASE WHEN any_value(f.won) IS NOT NULL THEN count(*) END AS attempts_needed
    FROM firsts f JOIN tagged t ON t.feed = f.feed AND t.page = f.page
        AND (f.won IS NULL OR (t.fetched_at, t.fetch_id) <= f.won)
    GROUP BY f.feed, f.page)
SELECT feed, attempts_needed, count(*) AS pages, count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share
FROM needed GROUP BY feed, attempts_needed"""
