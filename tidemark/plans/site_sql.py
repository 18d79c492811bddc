"""Expected-result SQL (DuckDB dialect) of the jobs in ``site_jobs``."""

from tidemark.plans.cdc_sql import _CHANGELOG, _MESSAGES
from tidemark.plans.audit_sql import _STEPS

_ONCE = """
once AS (SELECT DISTINCT * FROM impressions)"""

SITE_HOURS_ON_TIME_AND_LATE = "WITH" + _ONCE + """,
hours AS (
  SELECT h AS hour_start, (SELECT min(arrival_ts) FROM once WHERE event_ts >= h + INTERVAL 70 MINUTE) AS closed_at
  FROM (SELECT DISTINCT date_trunc('hour', event_ts) AS h FROM once)
)
SELECT hour_start, site_id, closed_at, count(*) FILTER (closed_at IS NULL OR arrival_ts <= closed_at) AS on_time,
  count(*) FILTER (arrival_ts > closed_at) AS late
FROM once JOIN hours ON hour_start = date_trunc('hour', event_ts) GROUP BY ALL"""

PURCHASES_WITH_LAST_IMPRESSION = "WITH" + _MESSAGES + "," + _CHANGELOG + "," + _STEPS + """,
present AS (SELECT topic, id, last.img AS img FROM (
  SELECT topic, id, arg_max({'alive': alive, 'img': img}, log_at) AS last FROM steps GROUP BY topic, id) WHERE last.alive),
purchases AS (SELECT id, CAST(img->>'$.member_id' AS BIGINT) AS member_id,
                     make_timestamp(CAST(img->>'$.created_ms' AS BIGINT) * 1000) AS created_at
              FROM present WHERE topic = 'lakesrc.shop.purchase'),
buyers AS (SELECT p.*, m.img->>'$.user_code' AS user_code
           FROM purchases p LEFT JOIN present m ON m.topic = 'lakesrc.crm.member' AND m.id = p.member_id)
SELECT id, member_id, created_at, seen.log_id, seen.site_id, seen.event_ts AS seen_at FROM (
  SELECT b.id, b.member_id, b.created_at,
    arg_max({'log_id': i.log_id, 'site_id': i.site_id, 'event_ts': i.event_ts}, (i.event_ts, i.log_id)) FILTER (i.log_id IS NOT NULL) AS seen
  FROM buyers b LEFT JOIN impressions i ON i.user_id = b.user_code AND i.event_ts <= b.created_at GROUP BY ALL)"""

VISITS_OF_USERS = "WITH" + _ONCE + """,
gaps AS (SELECT *, coalesce(event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE, true) AS begins
         FROM once WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, log_id)),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY user_id ORDER BY event_ts, log_id) AS visit FROM gaps)
SELECT user_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS impressions,
  count(DISTINCT site_id) AS sites, (arg_min({'s': site_id}, (event_ts, log_id))).s AS entry_site
FROM numbered GROUP BY user_id, visit"""
