"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is an independent statement of a job's result over the raw
tables, registered as views under their own names.  The test-suite runs them
in DuckDB and compares with the Spark jobs.  In DuckDB, local time is
``timezone(zone, timezone('UTC', ts))`` and the Monday-0 weekday is
``isodow(x) - 1``.
"""

# Shared pieces: distinct polls, zone rows with validity, parsed hours, matches.
_MATCHES_INTENDED = r"""
WITH polls AS (
  SELECT DISTINCT store_id, status, timestamp_utc FROM store_status WHERE store_id IS NOT NULL
), zones AS (
  SELECT DISTINCT store_id, timezone_str FROM store_timezone WHERE store_id IS NOT NULL
), loc AS (
  SELECT p.store_id, p.status, p.timestamp_utc,
         coalesce(z.timezone_str, 'America/Chicago') AS zone
  FROM polls p LEFT JOIN zones z USING (store_id)
), loc_ok AS (
  SELECT *, timezone(zone, timezone('UTC', timestamp_utc)) AS local_time
  FROM loc WHERE zone IN (SELECT name FROM pg_timezone_names())
), hrs AS (
  SELECT DISTINCT store_id, day, start_time_local, end_time_local FROM menu_hours WHERE store_id IS NOT NULL
), hs AS (
  SELECT store_id, day,
    CASE WHEN regexp_full_match(start_time_local, '([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])')
      THEN CAST(split_part(start_time_local, ':', 1) AS INT) * 3600 + CAST(split_part(start_time_local, ':', 2) AS INT) * 60
           + CAST(split_part(start_time_local, ':', 3) AS INT) END AS s,
    CASE WHEN regexp_full_match(end_time_local, '([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])')
      THEN CAST(split_part(end_time_local, ':', 1) AS INT) * 3600 + CAST(split_part(end_time_local, ':', 2) AS INT) * 60
           + CAST(split_part(end_time_local, ':', 3) AS INT) END AS e
  FROM hrs
), m AS (
  SELECT l.store_id, l.status, l.timestamp_utc, l.zone, l.local_time, h.day, h.s, h.e
  FROM loc_ok l JOIN hs h
    ON h.store_id = l.store_id AND h.day = isodow(l.local_time) - 1
   AND CAST(hour(l.local_time) AS INT) * 3600 BETWEEN h.s AND h.e
  WHERE h.s IS NOT NULL AND h.e IS NOT NULL
)
"""

UPTIME_REPORT_FIXED_WINDOWS = _MATCHES_INTENDED + r"""
, c AS (
  SELECT store_id,
    CAST(count_if(coalesce(timestamp_utc >= TIMESTAMP '2023-01-15' AND timestamp_utc < TIMESTAMP '2023-01-26' AND status = 'active', false)) AS BIGINT) AS uw,
    CAST(count_if(coalesce(timestamp_utc >= TIMESTAMP '2023-01-15' AND timestamp_utc < TIMESTAMP '2023-01-26' AND status = 'inactive', false)) AS BIGINT) AS dw,
    CAST(count_if(timestamp_utc >= TIMESTAMP '2023-01-15' AND timestamp_utc < TIMESTAMP '2023-01-26') AS BIGINT) AS nw,
    CAST(count_if(coalesce(CAST(timestamp_utc AS DATE) = DATE '2023-01-22' AND status = 'active', false)) AS BIGINT) AS ud,
    CAST(count_if(coalesce(CAST(timestamp_utc AS DATE) = DATE '2023-01-22' AND status = 'inactive', false)) AS BIGINT) AS dd,
    CAST(count_if(CAST(timestamp_utc AS DATE) = DATE '2023-01-22') AS BIGINT) AS nd,
    CAST(count_if(coalesce(timestamp_utc BETWEEN TIMESTAMP '2023-01-25 06:00:00' AND TIMESTAMP '2023-01-25 07:00:00' AND status = 'active', false)) AS BIGINT) AS uh,
    CAST(count_if(coalesce(timestamp_utc BETWEEN TIMESTAMP '2023-01-25 06:00:00' AND TIMESTAMP '2023-01-25 07:00:00' AND status = 'inactive', false)) AS BIGINT) AS dh,
    CAST(count_if(timestamp_utc BETWEEN TIMESTAMP '2023-01-25 06:00:00' AND TIMESTAMP '2023-01-25 07:00:00') AS BIGINT) AS nh
  FROM m GROUP BY store_id
)
SELECT store_id,
  uw AS uptime_last_week_in_hours, dw AS downtime_last_week_in_hours,
  ud AS uptime_last_day_in_hours, dd AS downtime_last_day_in_hours,
  uh * 60 AS uptime_last_hour_in_minutes, dh * 60 AS downtime_last_hour_in_minutes
FROM c WHERE nw > 0 AND nd > 0 AND nh > 0 ORDER BY store_id
"""

UPTIME_REPORT_LITERAL_PROFILE = r"""
WITH polls AS (
  SELECT DISTINCT store_id, status, timestamp_utc FROM store_status WHERE store_id IS NOT NULL
), zones AS (
  SELECT DISTINCT store_id, timezone_str FROM store_timezone WHERE store_id IS NOT NULL
), loc AS (
  SELECT p.store_id, p.status, p.timestamp_utc, coalesce(z.timezone_str, 'UTC') AS zone
  FROM polls p JOIN zones z USING (store_id)
), loc_ok AS (
  SELECT *, timezone(zone, timezone('UTC', timestamp_utc)) AS local_time
  FROM loc WHERE zone IN (SELECT name FROM pg_timezone_names())
), hrs AS (
  SELECT DISTINCT store_id, day, start_time_local, end_time_local FROM menu_hours WHERE store_id IS NOT NULL
), hs AS (
  SELECT store_id, day,
    CASE WHEN regexp_full_match(start_time_local, '([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])')
      THEN CAST(split_part(start_time_local, ':', 1) AS INT) * 3600 + CAST(split_part(start_time_local, ':', 2) AS INT) * 60
           + CAST(split_part(start_time_local, ':', 3) AS INT) END AS s
  FROM hrs
), m AS (
  SELECT l.* FROM loc_ok l JOIN hs h
    ON h.store_id = l.store_id AND h.day = isodow(l.local_time) - 1 AND CAST(hour(l.local_time) AS INT) * 3600 = h.s
), c AS (
  SELECT store_id,
    CAST(count_if(coalesce(CAST(timestamp_utc AS DATE) BETWEEN DATE '2023-01-15' AND DATE '2023-01-25' AND status = 'active', false)) AS BIGINT) AS uw,
    CAST(count_if(coalesce(CAST(timestamp_utc AS DATE) BETWEEN DATE '2023-01-15' AND DATE '2023-01-25' AND status = 'inactive', false)) AS BIGINT) AS dw,
    CAST(count_if(CAST(timestamp_utc AS DATE) BETWEEN DATE '2023-01-15' AND DATE '2023-01-25') AS BIGINT) AS nw,
    CAST(count_if(coalesce(CAST(timestamp_utc AS DATE) = DATE '2023-01-22' AND status = 'active', false)) AS BIGINT) AS ud,
    CAST(count_if(coalesce(CAST(timestamp_utc AS DATE) = DATE '2023-01-22' AND status = 'inactive', false)) AS BIGINT) AS dd,
    CAST(count_if(CAST(timestamp_utc AS DATE) = DATE '2023-01-22') AS BIGINT) AS nd,
    CAST(count_if(coalesce(timestamp_utc BETWEEN TIMESTAMP '2023-01-25 06:00:00' AND TIMESTAMP '2023-01-25 07:00:00' AND status = 'active', false)) AS BIGINT) AS uh,
    CAST(count_if(coalesce(timestamp_utc BETWEEN TIMESTAMP '2023-01-25 06:00:00' AND TIMESTAMP '2023-01-25 07:00:00' AND status = 'inactive', false)) AS BIGINT) AS dh,
    CAST(count_if(timestamp_utc BETWEEN TIMESTAMP '2023-01-25 06:00:00' AND TIMESTAMP '2023-01-25 07:00:00') AS BIGINT) AS nh
  FROM m GROUP BY store_id
)
SELECT store_id,
  uw AS uptime_last_week_in_hours, dw AS downtime_last_week_in_hours,
  ud AS uptime_last_day_in_hours, dd AS downtime_last_day_in_hours,
  uh * 60 AS uptime_last_hour_in_minutes, dh * 60 AS downtime_last_hour_in_minutes
FROM c WHERE nw > 0 AND nd > 0 AND nh > 0 ORDER BY store_id
"""

UPTIME_REPORT_ROLLING_DEFAULT_INSTANT = _MATCHES_INTENDED + r"""
, c AS (
  SELECT store_id,
    CAST(count_if(coalesce(timestamp_utc BETWEEN TIMESTAMP '2023-01-16 07:00:00' AND TIMESTAMP '2023-01-22 07:00:00' AND status = 'active', false)) AS BIGINT) AS uw,
    CAST(count_if(coalesce(timestamp_utc BETWEEN TIMESTAMP '2023-01-16 07:00:00' AND TIMESTAMP '2023-01-22 07:00:00' AND status = 'inactive', false)) AS BIGINT) AS dw,
    CAST(count_if(timestamp_utc BETWEEN TIMESTAMP '2023-01-16 07:00:00' AND TIMESTAMP '2023-01-22 07:00:00') AS BIGINT) AS nw,
    CAST(count_if(coalesce(timestamp_utc BETWEEN TIMESTAMP '2023-01-24 07:00:00' AND TIMESTAMP '2023-01-25 07:00:00' AND status = 'active', false)) AS BIGINT) AS ud,
    CAST(count_if(coalesce(timestamp_utc BETWEEN TIMESTAMP '2023-01-24 07:00:00' AND TIMESTAMP '2023-01-25 07:00:00' AND status = 'inactive', false)) AS BIGINT) AS dd,
    CAST(count_if(timestamp_utc BETWEEN TIMESTAMP '2023-01-24 07:00:00' AND TIMESTAMP '2023-01-25 07:00:00') AS BIGINT) AS nd,
    CAST(count_if(coalesce(timestamp_utc BETWEEN TIMESTAMP '2023-01-25 06:00:00' AND TIMESTAMP '2023-01-25 07:00:00' AND status = 'active', false)) AS BIGINT) AS uh,
    CAST(count_if(coalesce(timestamp_utc BETWEEN TIMESTAMP '2023-01-25 06:00:00' AND TIMESTAMP '2023-01-25 07:00:00' AND status = 'inactive', false)) AS BIGINT) AS dh,
    CAST(count_if(timestamp_utc BETWEEN TIMESTAMP '2023-01-25 06:00:00' AND TIMESTAMP '2023-01-25 07:00:00') AS BIGINT) AS nh
  FROM m GROUP BY store_id
)
SELECT store_id,
  uw AS uptime_last_week_in_hours, dw AS downtime_last_week_in_hours,
  ud AS uptime_last_day_in_hours, dd AS downtime_last_day_in_hours,
  uh * 60 AS uptime_last_hour_in_minutes, dh * 60 AS downtime_last_hour_in_minutes
FROM c WHERE nw > 0 AND nd > 0 AND nh > 0 ORDER BY store_id
"""

BUSINESS_HOUR_MATCHES = _MATCHES_INTENDED + r"""
SELECT store_id, timestamp_utc, status, zone AS timezone_str, local_time, day,
       s AS start_seconds, e AS end_seconds
FROM m
"""

DAILY_UPTIME_HISTORY = _MATCHES_INTENDED + r"""
SELECT store_id, CAST(timestamp_utc AS DATE) AS date_utc,
  CAST(count_if(coalesce(status = 'active', false)) AS BIGINT) AS uptime_hours,
  CAST(count_if(coalesce(status = 'inactive', false)) AS BIGINT) AS downtime_hours,
  CAST(count(*) AS BIGINT) AS n_matches
FROM m GROUP BY ALL
"""

STORES_FAILING_TOGETHER = _MATCHES_INTENDED + r"""
, d AS (SELECT DISTINCT store_id, date_trunc('hour', timestamp_utc) AS h FROM m
        WHERE status = 'inactive' AND timestamp_utc >= TIMESTAMP '2023-01-08' AND timestamp_utc < TIMESTAMP '2023-01-26')
, n AS (SELECT store_id, count(*) AS n FROM d GROUP BY store_id)
, p AS (SELECT a.store_id AS store_a, b.store_id AS store_b, count(*) AS hours_both
        FROM d a JOIN d b ON a.h = b.h AND a.store_id < b.store_id GROUP BY ALL)
SELECT store_a, store_b, hours_both, x.n + y.n - hours_both AS hours_either,
  hours_both / (x.n + y.n - hours_both) AS overlap
FROM p JOIN n x ON x.store_id = store_a JOIN n y ON y.store_id = store_b
WHERE hours_both >= 3 AND hours_both / (x.n + y.n - hours_both) >= 0.5
"""

ZONE_UPTIME_SUMMARY = _MATCHES_INTENDED + r"""
, w AS (SELECT * FROM m WHERE timestamp_utc >= TIMESTAMP '2023-01-15' AND timestamp_utc < TIMESTAMP '2023-01-26')
SELECT zone AS timezone_str, CAST(count(DISTINCT store_id) AS BIGINT) AS n_stores,
  CAST(count_if(coalesce(status = 'active', false)) AS BIGINT) AS uptime, CAST(count_if(coalesce(status = 'inactive', false)) AS BIGINT) AS downtime
FROM w GROUP BY zone
UNION ALL
SELECT NULL, CAST(count(DISTINCT store_id) AS BIGINT), CAST(count_if(coalesce(status = 'active', false)) AS BIGINT),
  CAST(count_if(coalesce(status = 'inactive', false)) AS BIGINT) FROM w
"""

PERIOD_UPTIME = _MATCHES_INTENDED + r"""
SELECT 'week' AS period, store_id, CAST(count_if(coalesce(status = 'active', false)) AS BIGINT) AS uptime,
  CAST(count_if(coalesce(status = 'inactive', false)) AS BIGINT) AS downtime
FROM m WHERE timestamp_utc >= TIMESTAMP '2023-01-15' AND timestamp_utc < TIMESTAMP '2023-01-26' GROUP BY store_id
UNION ALL
SELECT 'day', store_id, CAST(count_if(coalesce(status = 'active', false)) AS BIGINT), CAST(count_if(coalesce(status = 'inactive', false)) AS BIGINT)
FROM m WHERE CAST(timestamp_utc AS DATE) = DATE '2023-01-22' GROUP BY store_id
UNION ALL
SELECT 'hour', store_id, CAST(count_if(coalesce(status = 'active', false)) AS BIGINT) * 60, CAST(count_if(coalesce(status = 'inactive', false)) AS BIGINT) * 60
FROM m WHERE timestamp_utc BETWEEN TIMESTAMP '2023-01-25 06:00:00' AND TIMESTAMP '2023-01-25 07:00:00' GROUP BY store_id
"""

LOCAL_POLL_TIMES = r"""
WITH polls AS (
  SELECT DISTINCT store_id, status, timestamp_utc FROM store_status WHERE store_id IS NOT NULL
), zones AS (
  SELECT DISTINCT store_id, timezone_str FROM store_timezone WHERE store_id IS NOT NULL
), loc AS (
  SELECT p.store_id, p.timestamp_utc, p.status, coalesce(z.timezone_str, 'America/Chicago') AS timezone_str,
         z.timezone_str IS NULL AS zone_defaulted
  FROM polls p LEFT JOIN zones z USING (store_id)
)
SELECT store_id, timestamp_utc, status, timezone_str, zone_defaulted,
  timezone(timezone_str, timezone('UTC', timestamp_utc)) AS local_time,
  CAST(isodow(timezone(timezone_str, timezone('UTC', timestamp_utc))) - 1 AS INT) AS local_weekday,
  CAST(hour(timezone(timezone_str, timezone('UTC', timestamp_utc))) * 3600 AS INT) AS local_hour_seconds
FROM loc WHERE timezone_str IN (SELECT name FROM pg_timezone_names())
"""

WEEKDAY_HOUR_PROFILE = r"""
WITH l AS (SELECT DISTINCT * EXCLUDE (zone_defaulted) FROM (""" + LOCAL_POLL_TIMES + r"""))
SELECT store_id, local_weekday, CAST(local_hour_seconds / 3600 AS INT) AS local_hour,
  CAST(count(*) AS BIGINT) AS n_polls, CAST(count_if(coalesce(status = 'active', false)) AS BIGINT) AS n_active,
  CAST(count_if(coalesce(status = 'inactive', false)) AS BIGINT) AS n_inactive
FROM l GROUP BY ALL
"""

MENU_HOURS_SECONDS = r"""
WITH r AS (SELECT DISTINCT store_id, day, start_time_local, end_time_local FROM menu_hours),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(start_time_local, '([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])')
      THEN CAST(split_part(start_time_local, ':', 1) AS INT) * 3600 + CAST(split_part(start_time_local, ':', 2) AS INT) * 60
           + CAST(split_part(start_time_local, ':', 3) AS INT) END AS start_seconds,
    CASE WHEN regexp_full_match(end_time_local, '([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])')
      THEN CAST(split_part(end_time_local, ':', 1) AS INT) * 3600 + CAST(split_part(end_time_local, ':', 2) AS INT) * 60
           + CAST(split_part(end_time_local, ':', 3) AS INT) END AS end_seconds
  FROM r
)
SELECT *, start_seconds IS NOT NULL AND end_seconds IS NOT NULL AS valid,
  coalesce(end_seconds < start_seconds, false) AS overnight,
  coalesce(end_seconds = start_seconds, false) AS empty
FROM p
"""

STORE_STATUS_TOTALS = r"""
WITH d AS (SELECT DISTINCT store_id, status, timestamp_utc FROM store_status WHERE store_id IS NOT NULL)
SELECT store_id, count(*) AS n_polls,
  count(*) FILTER (WHERE status = 'active') AS n_active,
  count(*) FILTER (WHERE status = 'inactive') AS n_inactive,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('active', 'inactive')) AS n_other
FROM d GROUP BY store_id
"""

STATUS_VALUE_PROFILE = r"""
SELECT status, count(*) AS n_rows, count(DISTINCT store_id) AS n_stores,
  CASE WHEN status = 'active' THEN 'up' WHEN status = 'inactive' THEN 'down' ELSE 'neither' END AS counted_as
FROM store_status GROUP BY status
"""

CONFLICTING_POLLS = r"""
SELECT store_id, timestamp_utc, count(*) AS n_rows,
  list_sort(list_distinct(list(status))) AS statuses, bool_or(status IS NULL) AS has_null
FROM store_status WHERE store_id IS NOT NULL
GROUP BY store_id, timestamp_utc
HAVING count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) >= 2
"""

POLL_FRESHNESS_DEFAULT = r"""
WITH u AS (SELECT * FROM store_status WHERE store_id IS NOT NULL AND timestamp_utc <= TIMESTAMP '2023-01-26 00:00:00'),
l AS (SELECT store_id, max(timestamp_utc) AS last_poll_utc FROM u GROUP BY store_id)
SELECT l.store_id, l.last_poll_utc, min(u.status) AS last_status,
  epoch_us(TIMESTAMP '2023-01-26 00:00:00' - l.last_poll_utc) / 3600e6 AS hours_since,
  epoch_us(TIMESTAMP '2023-01-26 00:00:00' - l.last_poll_utc) / 3600e6 > 2 AS stale
FROM l JOIN u ON u.store_id = l.store_id AND u.timestamp_utc = l.last_poll_utc
GROUP BY l.store_id, l.last_poll_utc
"""

POLL_GAP_STATS = r"""
WITH i AS (SELECT DISTINCT store_id, timestamp_utc FROM store_status WHERE store_id IS NOT NULL),
g AS (SELECT store_id, (epoch_us(timestamp_utc) - epoch_us(lag(timestamp_utc) OVER (PARTITION BY store_id ORDER BY timestamp_utc))) / 1e6 AS gap FROM i)
SELECT store_id, count(*) AS n_instants, count(*) - 1 AS n_gaps, min(gap) AS min_gap_s, max(gap) AS max_gap_s,
  avg(gap) AS mean_gap_s
FROM g GROUP BY store_id
"""

STORE_OUTAGES = r"""
WITH e AS (
  SELECT DISTINCT store_id, timestamp_utc, status FROM store_status
  WHERE store_id IS NOT NULL AND status IN ('active', 'inactive')
), s AS (
  SELECT *, lag(status) OVER w AS prev_status, lead(timestamp_utc) OVER w AS next_ts,
    row_number() OVER w AS rn
  FROM e WINDOW w AS (PARTITION BY store_id ORDER BY timestamp_utc, status)
), r AS (
  SELECT *, sum(CASE WHEN status = 'inactive' AND coalesce(prev_status, '') <> 'inactive' THEN 1 ELSE 0 END)
    OVER (PARTITION BY store_id ORDER BY timestamp_utc, status ROWS UNBOUNDED PRECEDING) AS run_no
  FROM s
)
SELECT store_id, min(timestamp_utc) AS start_utc, max(timestamp_utc) AS end_utc, count(*) AS n_polls,
  first(next_ts ORDER BY rn DESC) AS recovered_utc
FROM r WHERE status = 'inactive' GROUP BY store_id, run_no
"""

HOURLY_STATUS_GRID_DEFAULT = r"""
WITH dp AS (
  SELECT DISTINCT store_id, status, timestamp_utc FROM store_status
  WHERE store_id IS NOT NULL AND status IN ('active', 'inactive') AND timestamp_utc < TIMESTAMP '2023-01-26 00:00:00'
), p AS (
  SELECT store_id, timestamp_utc,
    CASE WHEN bool_or(status = 'active') THEN 'active' ELSE 'inactive' END AS status
  FROM (SELECT DISTINCT store_id, status, timestamp_utc FROM store_status
        WHERE store_id IS NOT NULL AND status IN ('active', 'inactive')
          AND timestamp_utc < TIMESTAMP '2023-01-26 00:00:00')
  GROUP BY store_id, timestamp_utc
), s AS (SELECT DISTINCT store_id FROM p),
g AS (
  SELECT s.store_id, h.generate_series AS hour_start
  FROM s, generate_series(TIMESTAMP '2023-01-08 00:00:00', TIMESTAMP '2023-01-25 23:00:00', INTERVAL 1 HOUR) h
), c AS (
  SELECT g.store_id, g.hour_start, count(p.timestamp_utc) AS n_polls
  FROM g LEFT JOIN dp p ON p.store_id = g.store_id AND p.timestamp_utc >= g.hour_start
    AND p.timestamp_utc < g.hour_start + INTERVAL 1 HOUR
  GROUP BY g.store_id, g.hour_start
), lastp AS (
  SELECT g.store_id, g.hour_start, max(p.timestamp_utc) AS last_poll_utc
  FROM g LEFT JOIN p ON p.store_id = g.store_id AND p.timestamp_utc < g.hour_start + INTERVAL 1 HOUR
  GROUP BY g.store_id, g.hour_start
)
SELECT c.store_id, c.hour_start, c.n_polls, p.status AS last_status, l.last_poll_utc
FROM c JOIN lastp l USING (store_id, hour_start)
LEFT JOIN p ON p.store_id = l.store_id AND p.timestamp_utc = l.last_poll_utc
"""

DOWNTIME_OUTLIER_STORES = r"""
WITH d AS (SELECT DISTINCT store_id, status, timestamp_utc FROM store_status WHERE store_id IS NOT NULL),
s AS (
  SELECT store_id, count(*) FILTER (WHERE status IN ('active', 'inactive')) AS n_polls,
    count(*) FILTER (WHERE status = 'inactive') AS down
  FROM d GROUP BY store_id
), p AS (SELECT store_id, n_polls, down / n_polls AS down_ratio FROM s WHERE n_polls >= 20),
st AS (SELECT avg(down_ratio) AS m, stddev_pop(down_ratio) AS sd FROM p)
SELECT store_id, n_polls, down_ratio, (down_ratio - m) / sd AS z FROM p, st
WHERE sd > 0 AND (down_ratio - m) / sd > 3
"""

STORES_MISSING_DIMENSIONS = r"""
WITH pol AS (
  SELECT store_id, count(*) AS n_polls FROM (SELECT DISTINCT * FROM store_status WHERE store_id IS NOT NULL) GROUP BY store_id
), z AS (
  SELECT store_id, count(*) AS n_rows, count(timezone_str) AS named,
    bool_or(timezone_str IS NOT NULL AND timezone_str NOT IN (SELECT name FROM pg_timezone_names())) AS invalid
  FROM (SELECT DISTINCT store_id, timezone_str FROM store_timezone) GROUP BY store_id
), h AS (SELECT DISTINCT store_id FROM menu_hours), f AS (
  SELECT p.store_id, p.n_polls, z.store_id IS NULL AS no_zone_row,
    z.store_id IS NOT NULL AND z.named = 0 AS null_zone_only,
    coalesce(z.invalid, false) AS invalid_zone, h.store_id IS NULL AS no_hours
  FROM pol p LEFT JOIN z USING (store_id) LEFT JOIN h USING (store_id)
)
SELECT * FROM f WHERE no_zone_row OR null_zone_only OR invalid_zone OR no_hours
"""

EFFECTIVE_STORE_ZONES = r"""
WITH ids AS (
  SELECT store_id FROM store_status WHERE store_id IS NOT NULL
  UNION SELECT store_id FROM store_timezone WHERE store_id IS NOT NULL
), r AS (
  SELECT DISTINCT store_id, timezone_str, timezone_str IN (SELECT name FROM pg_timezone_names()) AS ok FROM store_timezone
), z AS (
  SELECT store_id, count(*) AS n_zone_rows,
    list_sort(list_distinct(list(timezone_str))) AS zones,
    list_sort(list_distinct(list(timezone_str) FILTER (WHERE timezone_str IS NOT NULL AND NOT ok))) AS invalid_zones,
    list_sort(list_distinct(list(timezone_str) FILTER (WHERE ok))) AS valid_zones
  FROM r GROUP BY store_id
)
SELECT i.store_id, coalesce(z.n_zone_rows, 0) AS n_zone_rows,
  coalesce(z.zones, []::VARCHAR[]) AS zones, coalesce(z.invalid_zones, []::VARCHAR[]) AS invalid_zones,
  CASE WHEN len(coalesce(z.invalid_zones, [])) > 0 THEN NULL
       WHEN len(coalesce(z.zones, [])) = 0 THEN 'America/Chicago'
       WHEN len(z.valid_zones) = 1 THEN z.valid_zones[1] END AS effective_zone,
  CASE WHEN len(coalesce(z.invalid_zones, [])) > 0 THEN 'invalid'
       WHEN len(coalesce(z.zones, [])) = 0 THEN 'defaulted'
       WHEN len(z.valid_zones) >= 2 THEN 'ambiguous' ELSE 'ok' END AS state
FROM ids i LEFT JOIN z USING (store_id)
"""

OVERLAPPING_HOURS = r"""
WITH m AS (""" + MENU_HOURS_SECONDS + r"""),
iv AS (SELECT DISTINCT store_id, day, start_seconds AS s, end_seconds AS e FROM m WHERE valid AND e >= s AND store_id IS NOT NULL)
SELECT a.store_id, a.day, a.s AS start_a, a.e AS end_a, b.s AS start_b, b.e AS end_b
FROM iv a JOIN iv b ON a.store_id = b.store_id AND a.day = b.day
WHERE (a.s < b.s OR (a.s = b.s AND a.e < b.e)) AND a.s <= b.e AND b.s <= a.e
"""

# Feed rows with their parsed store id (sid) and timestamp (ts); null when bad.
_PARSED_FEED = r"""
WITH f AS (
  SELECT store_id AS raw_store_id, status, timestamp_utc AS raw_ts,
    CASE WHEN regexp_full_match(trim(store_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(store_id) AS BIGINT) END AS sid,
    CASE WHEN regexp_full_match(timestamp_utc, '([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?( UTC|Z|\+00:00)?')
      THEN TRY_CAST(
        regexp_extract(timestamp_utc, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?', 1) || ' ' ||
        regexp_extract(timestamp_utc, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?', 2) ||
        regexp_extract(timestamp_utc, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?', 3)
        AS TIMESTAMP) END AS ts
  FROM status_feed
)
"""

INSERT_NEW_POLLS = _PARSED_FEED + r"""
, g AS (
  SELECT sid AS store_id, CASE WHEN bool_or(status IS NULL) THEN NULL ELSE min(status) END AS status, ts AS timestamp_utc
  FROM f WHERE sid IS NOT NULL AND ts IS NOT NULL GROUP BY sid, ts
)
SELECT * FROM g WHERE NOT EXISTS (
  SELECT 1 FROM store_status s WHERE s.store_id IS NOT DISTINCT FROM g.store_id AND s.timestamp_utc = g.timestamp_utc)
"""

CHECKED_STATUS_LOAD = _PARSED_FEED + r"""
SELECT raw_store_id AS store_id, status, raw_ts AS timestamp_utc,
  CASE WHEN sid IS NULL THEN 'bad_store_id' ELSE 'bad_timestamp' END AS reason
FROM f WHERE sid IS NULL OR ts IS NULL
"""

_GEOCODED = r"""
WITH req AS (SELECT DISTINCT ON (request_id) * FROM city_requests),
win AS (
  SELECT lower(city) AS name_lower, arg_min(city_id, (latitude, longitude, city_id)) AS city_id,
    arg_min(latitude, (latitude, longitude, city_id)) AS latitude, arg_min(longitude, (latitude, longitude, city_id)) AS longitude
  FROM cities GROUP BY lower(city)
), geo AS (
  SELECT r.request_id, r.city, w.city_id, w.latitude, w.longitude, r.requested_at
  FROM req r LEFT JOIN win w ON lower(r.city) = w.name_lower
)
"""

GEOCODE_CITY_REQUESTS = _GEOCODED + r"""
SELECT request_id, city, city_id, latitude, longitude FROM geo
"""

LATEST_WEATHER_DEFAULT_INSTANT = r"""
SELECT latitude, longitude, observation_id, observed_at, temperature, windspeed, weathercode FROM (
  SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY observed_at DESC, observation_id DESC) AS rn
  FROM weather_observations WHERE observed_at <= TIMESTAMP '2023-01-25 07:00:00'
) WHERE rn = 1
"""

CITY_WEATHER_DEFAULT_INSTANT = _GEOCODED + r"""
, lw AS (""" + LATEST_WEATHER_DEFAULT_INSTANT + r""")
SELECT g.request_id, g.city, g.city_id, g.latitude, g.longitude, lw.observed_at, lw.temperature, lw.windspeed, lw.weathercode
FROM geo g LEFT JOIN lw ON g.latitude = lw.latitude AND g.longitude = lw.longitude
"""

REQUEST_TIME_WEATHER = _GEOCODED + r"""
, obs AS (SELECT DISTINCT ON (observation_id) * FROM weather_observations),
m AS (
  SELECT g.request_id, arg_max(o.observation_id, (o.observed_at, o.observation_id)) AS observation_id
  FROM geo g JOIN obs o ON o.latitude = g.latitude AND o.longitude = g.longitude AND o.observed_at <= g.requested_at
  GROUP BY g.request_id
)
SELECT g.request_id, g.requested_at, g.city_id, o.observation_id, o.observed_at, o.temperature
FROM geo g LEFT JOIN m USING (request_id) LEFT JOIN obs o ON o.observation_id = m.observation_id
"""

CITY_NAME_COLLISIONS = r"""
SELECT lower(city) AS name_lower, count(*) AS n_cities, count(DISTINCT (latitude, longitude)) AS n_places,
  count(DISTINCT country_code) AS n_countries,
  arg_min(latitude, (latitude, longitude, city_id)) AS latitude, arg_min(longitude, (latitude, longitude, city_id)) AS longitude
FROM cities GROUP BY lower(city) HAVING count(*) >= 2
"""

UNKNOWN_CITY_REQUESTS = r"""
WITH req AS (SELECT DISTINCT ON (request_id) * FROM city_requests)
SELECT lower(city) AS name_lower, count(*) AS n_requests, min(requested_at) AS first_requested, max(requested_at) AS last_requested
FROM req WHERE city IS NOT NULL AND lower(city) NOT IN (SELECT lower(city) FROM cities)
GROUP BY lower(city)
"""

CITY_REQUEST_COUNTS = _GEOCODED + r"""
SELECT city_id, CAST(requested_at AS DATE) AS date_utc, count(DISTINCT request_id) AS n_requests FROM geo GROUP BY ALL
"""

DAILY_CITY_WEATHER = r"""
WITH d AS (SELECT DISTINCT * FROM weather_observations),
w AS (SELECT latitude, longitude, observed_at, arg_max(temperature, observation_id) AS t, max(observation_id) AS id
      FROM d GROUP BY ALL),
w2 AS (SELECT w.latitude, w.longitude, w.observed_at, d.temperature FROM w JOIN d ON d.observation_id = w.id
       AND d.latitude = w.latitude AND d.longitude = w.longitude AND d.observed_at = w.observed_at)
SELECT latitude, longitude, CAST(observed_at AS DATE) AS date_utc, count(*) AS n_readings, min(temperature) AS min_temp,
  max(temperature) AS max_temp, avg(temperature) AS mean_temp
FROM w2 WHERE temperature IS NOT NULL AND temperature <> -999.0 GROUP BY ALL
"""

OBSERVATION_QUALITY = r"""
WITH per_id AS (
  SELECT observation_id, count(*) AS n_rows, any_value(latitude) AS latitude, any_value(longitude) AS longitude,
    any_value(observed_at) AS observed_at, any_value(temperature) AS temperature
  FROM weather_observations GROUP BY observation_id
), newest AS (SELECT latitude, longitude, observed_at, max(observation_id) AS newest FROM weather_observations GROUP BY ALL),
places AS (SELECT DISTINCT latitude, longitude FROM cities),
j AS (
  SELECT p.*, n.newest, c.latitude IS NOT NULL AS has_city FROM per_id p
  LEFT JOIN newest n USING (latitude, longitude, observed_at)
  LEFT JOIN places c ON c.latitude = p.latitude AND c.longitude = p.longitude
), i AS (
  SELECT observation_id, list_filter([
    CASE WHEN NOT has_city THEN 'no_city' END,
    CASE WHEN temperature IS NULL THEN 'null_temperature' END,
    CASE WHEN temperature = -999.0 THEN 'sentinel_temperature' END,
    CASE WHEN newest > observation_id THEN 'superseded' END,
    CASE WHEN n_rows > 1 THEN 'repeated' END], lambda x: x IS NOT NULL) AS issues FROM j
)
SELECT * FROM i WHERE len(issues) > 0
"""
