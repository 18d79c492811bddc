"""Expected-result SQL (DuckDB dialect) of the jobs in ``audit_jobs``."""

from tidemark.plans.cdc_sql import _CHANGELOG, _MESSAGES

# Row states per id in log order: a key's delete, or its move to another id, leaves no row.
_STEPS = """
steps AS (
  SELECT topic, CAST(img->>'$.id' AS BIGINT) AS id, kind IN ('+I', '+U') AS alive, img, src_ts_ms,
         CAST(ingest_ts AS DATE) AS day, (src_file, src_pos, kind_rank) AS log_at, (src_file, src_pos) AS change
  FROM changelog
)"""

PURCHASES_WITH_PRICE_THEN_AND_NOW = "WITH" + _MESSAGES + "," + _CHANGELOG + "," + _STEPS + """,
prices AS (SELECT id, src_ts_ms, log_at, {'p': CASE WHEN alive THEN CAST(img->>'$.price_cents' AS BIGINT) END} AS price
           FROM steps WHERE topic = 'lakesrc.shop.product'),
purchases AS (
  SELECT id, CAST(img->>'$.product_id' AS BIGINT) AS product_id, CAST(img->>'$.qty' AS INTEGER) AS qty,
         CAST(img->>'$.created_ms' AS BIGINT) AS created_ms
  FROM (SELECT id, arg_max({'alive': alive, 'img': img}, log_at) AS last FROM steps WHERE topic = 'lakesrc.shop.purchase' GROUP BY id)
  CROSS JOIN (SELECT last.img AS img) WHERE last.alive
)
SELECT u.id, u.product_id, u.qty, make_timestamp(u.created_ms * 1000) AS created_at,
  (arg_max(p.price, p.log_at) FILTER (p.src_ts_ms <= u.created_ms)).p AS price_then_cents,
  (arg_max(p.price, p.log_at)).p AS price_now_cents
FROM purchases u LEFT JOIN prices p ON p.id = u.product_id GROUP BY u.id, u.product_id, u.qty, u.created_ms"""

DAILY_COMPACTION_EFFECTS = "WITH" + _MESSAGES + "," + _CHANGELOG + "," + _STEPS + """,
days AS (SELECT topic, CAST(ingest_ts AS DATE) AS day, count(*) AS changes FROM changes GROUP BY ALL),
states AS (
  SELECT d.topic, d.day, s.id, arg_max({'alive': alive, 'change': change}, log_at) AS now,
         arg_max({'alive': alive, 'change': change}, log_at) FILTER (s.day < d.day) AS before
  FROM days d JOIN steps s ON s.topic = d.topic AND s.day <= d.day AND s.id IS NOT NULL GROUP BY ALL
)
SELECT topic, day AS commit_date, any_value(changes) AS changes,
  count(*) FILTER (now.alive AND NOT coalesce(before.alive, false)) AS inserted,
  count(*) FILTER (now.alive AND before.alive AND now.change <> before.change) AS updated,
  count(*) FILTER (NOT now.alive AND before.alive) AS deleted, count(*) FILTER (now.alive) AS live_rows
FROM days LEFT JOIN states USING (topic, day) GROUP BY topic, day"""
