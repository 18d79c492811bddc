"""Expected-result SQL (DuckDB dialect) of the jobs in ``history_jobs``."""

from tidemark.plans.cdc_sql import _CHANGELOG, _MESSAGES
from tidemark.plans.lookup_sql import _CURRENT_MEMBERS, _KV_FINAL

PRODUCT_VERSIONS = "WITH" + _MESSAGES + "," + _CHANGELOG + """,
typed AS (SELECT *, CAST(img->>'$.id' AS BIGINT) AS id FROM changelog WHERE topic = 'lakesrc.shop.product'),
steps AS (
  SELECT *, lead(src_ts_ms) OVER w AS next_ms, lead(1) OVER w IS NULL AS is_current FROM typed t
  WHERE kind <> '-U' OR NOT EXISTS (SELECT 1 FROM typed p WHERE p.kind = '+U' AND p.id = t.id
                                    AND p.src_file = t.src_file AND p.src_pos = t.src_pos)
  WINDOW w AS (PARTITION BY id ORDER BY src_file, src_pos, kind_rank)
)
SELECT id, img->>'$.name' AS name, CAST(img->>'$.price_cents' AS BIGINT) AS price_cents,
  CASE WHEN op <> 'r' THEN make_timestamp(src_ts_ms * 1000) END AS valid_from,
  make_timestamp(next_ms * 1000) AS valid_to, is_current, src_file, src_pos
FROM steps WHERE kind IN ('+I', '+U')"""

STORE_AT_LAST_WRITE = """
WITH latest AS (
  SELECT *, CASE WHEN ttl_seconds > 0 THEN written_at + to_seconds(ttl_seconds) END AS expires_at,
         row_number() OVER (PARTITION BY db, key, field ORDER BY seq DESC) AS rn
  FROM kv_writes WHERE op = 'set'
)
SELECT db, key, field, value, seq, written_at, expires_at FROM latest s
WHERE rn = 1 AND (expires_at IS NULL OR expires_at > (SELECT max(written_at) FROM kv_writes))
  AND NOT EXISTS (SELECT 1 FROM kv_writes d WHERE d.op = 'del' AND d.db = s.db AND d.key = s.key AND d.seq > s.seq
                  AND (d.field IS NULL OR d.field = s.field))"""

STORE_COMMANDS_FOR_MEMBERS = _CURRENT_MEMBERS + "," + _KV_FINAL + """,
wanted AS (SELECT user_code, arg_max({'age': age_band, 'sex': sex}, id) AS w FROM members
           WHERE user_code IS NOT NULL GROUP BY user_code),
present AS (SELECT key, CASE WHEN ok THEN value END AS value FROM kv_obj WHERE db = 0)
SELECT 'set' AS op, user_code AS key, w.age, w.sex,
  '{' || concat_ws(',', '"age":' || to_json(w.age), '"sex":' || to_json(w.sex)) || '}' AS value
FROM wanted LEFT JOIN present ON key = user_code
WHERE value IS NULL OR value->>'$.age' IS DISTINCT FROM w.age OR value->>'$.sex' IS DISTINCT FROM w.sex
UNION ALL
SELECT 'del', key, NULL, NULL, NULL FROM present WHERE key NOT IN (SELECT user_code FROM wanted)"""

AUDIENCE_PER_HOUR_SITE_AND_AGE = "WITH" + _KV_FINAL + """,
once AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY arrival_ts, user_id NULLS FIRST,
                                                     site_id NULLS FIRST, event_ts) AS rn FROM impressions) t WHERE rn = 1)
SELECT date_trunc('hour', i.event_ts) AS hour_start, i.site_id, CASE WHEN k.ok THEN k.value->>'$.age' END AS age,
  count(*) AS impressions, count(DISTINCT i.user_id) AS users
FROM once i LEFT JOIN kv_obj k ON k.db = 0 AND i.user_id = k.key GROUP BY 1, 2, 3"""
