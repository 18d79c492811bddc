"""Expected-result SQL (DuckDB dialect) stating what the lookup, key-value, relational
and lake jobs return, over the input tables registered as views of their names."""

from tidemark.plans.cdc_sql import _CHANGELOG, _MESSAGES

# Final state of one store database: last write per key by seq, 'del' absent.
_KV_FINAL = """
kv_last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY db, key ORDER BY seq DESC) AS rn
                 FROM kv_writes WHERE db IN (0, 1, 3)) t WHERE rn = 1 AND op = 'set'
),
kv_obj AS (
  SELECT db, key, value, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok
  FROM kv_last
),
kv_hash AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key, field ORDER BY seq DESC) AS rn
                 FROM kv_writes WHERE db = 2) t WHERE rn = 1 AND op = 'set'
)"""

IMPRESSIONS_WITH_RELATIONAL_PROFILE = """
SELECT i.log_id, i.event_ts, i.user_id, m.age_band AS age, m.sex
FROM impressions i LEFT JOIN member_dim m ON i.user_id = m.user_code"""

IMPRESSIONS_WITH_MEMBER_INNER = """
SELECT i.log_id, i.user_id, i.site_id, m.age_band, m.sex, m.city
FROM impressions i JOIN member_dim m ON i.user_id = m.user_code"""

IMPRESSIONS_WITH_JSON_PROFILE = "WITH" + _KV_FINAL + """
SELECT i.log_id, i.user_id, i.event_ts,
  CASE WHEN k.ok THEN k.value->>'$.age' END AS age, CASE WHEN k.ok THEN k.value->>'$.sex' END AS sex
FROM impressions i LEFT JOIN kv_obj k ON k.db = 0 AND i.user_id = k.key"""

IMPRESSIONS_WITH_HASH_PROFILE = "WITH" + _KV_FINAL + """
SELECT i.log_id, i.user_id, a.value AS age, s.value AS sex
FROM impressions i
LEFT JOIN kv_hash a ON a.key = i.user_id AND a.field = 'age'
LEFT JOIN kv_hash s ON s.key = i.user_id AND s.field = 'sex'"""

IMPRESSIONS_WITH_PAIRS_PROFILE = "WITH" + _KV_FINAL + """,
items AS (
  SELECT key, item, idx FROM (
    SELECT key, unnest(string_split(value, ',')) AS item, generate_subscripts(string_split(value, ','), 1) AS idx
    FROM kv_last WHERE db = 1) t WHERE strpos(item, '=') > 0
),
named AS (
  SELECT key, split_part(item, '=', 1) AS name, substr(item, strpos(item, '=') + 1) AS v, idx FROM items
),
last_named AS (
  SELECT key, name, arg_max(v, idx) AS v FROM named GROUP BY key, name
)
SELECT i.log_id, i.user_id, a.v AS age, s.v AS sex
FROM impressions i
LEFT JOIN last_named a ON a.key = i.user_id AND a.name = 'age'
LEFT JOIN last_named s ON s.key = i.user_id AND s.name = 'sex'"""

IMPRESSIONS_WITH_COMPOSITE_KEY_PROFILE = "WITH" + _KV_FINAL + """
SELECT i.log_id, i.user_id, i.site_id,
  CASE WHEN k.ok THEN k.value->>'$.segment' END AS segment,
  CASE WHEN k.ok THEN TRY_CAST(k.value->>'$.visits' AS INTEGER) END AS visits
FROM impressions i LEFT JOIN kv_obj k ON k.db = 3 AND i.user_id || ':' || i.site_id = k.key"""

IMPRESSIONS_WITH_CITY_FIELD = "WITH" + _KV_FINAL + """
SELECT i.log_id, i.user_id, c.value AS city
FROM impressions i LEFT JOIN kv_hash c ON c.key = i.user_id AND c.field = 'city'"""

DAILY_PROFILE_LOOKUP_COVERAGE = "WITH" + _KV_FINAL + """
SELECT CAST(i.arrival_ts AS DATE) AS arrival_date, count(*) AS lookups,
  count(*) FILTER (WHERE k.ok) AS hits, count(*) - count(*) FILTER (WHERE k.ok) AS misses,
  count(*) FILTER (WHERE i.user_id IS NULL) AS null_keys
FROM impressions i LEFT JOIN kv_obj k ON k.db = 0 AND i.user_id = k.key GROUP BY 1"""

_CURRENT_MEMBERS = "WITH" + _MESSAGES + "," + _CHANGELOG + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY CAST(img->>'$.id' AS BIGINT)
                               ORDER BY src_file DESC, src_pos DESC, kind_rank DESC) AS rn
  FROM changelog WHERE topic = 'lakesrc.crm.member'
),
members AS (
  SELECT CAST(img->>'$.id' AS BIGINT) AS id, img->>'$.user_code' AS user_code, img->>'$.name' AS name,
         img->>'$.age_band' AS age_band, img->>'$.sex' AS sex, img->>'$.city' AS city
  FROM ranked WHERE rn = 1 AND kind IN ('+I', '+U')
)"""

IMPRESSIONS_WITH_CURRENT_MEMBERS = _CURRENT_MEMBERS + """
SELECT i.log_id, i.user_id, i.event_ts, m.id AS member_id, m.age_band, m.sex, m.city
FROM impressions i LEFT JOIN members m ON i.user_id = m.user_code"""

MEMBER_STORE_ENTRIES = _CURRENT_MEMBERS + """
SELECT 'pairs' AS mode, user_code AS key, CAST(NULL AS VARCHAR) AS field,
  concat_ws(',', 'age=' || age_band, 'sex=' || sex) AS value FROM members WHERE user_code IS NOT NULL
UNION ALL SELECT 'hash', user_code, 'age_band', age_band FROM members WHERE user_code IS NOT NULL AND age_band IS NOT NULL
UNION ALL SELECT 'hash', user_code, 'sex', sex FROM members WHERE user_code IS NOT NULL AND sex IS NOT NULL
UNION ALL SELECT 'hash', user_code, 'city', city FROM members WHERE user_code IS NOT NULL AND city IS NOT NULL"""

STORE_AFTER_IMPRESSION_SETS = """
SELECT user_id AS key, arg_max(coalesce(site_id, ''), (arrival_ts, log_id)) AS value
FROM impressions WHERE user_id IS NOT NULL GROUP BY user_id"""

_STORE_STATE = """
per_entry AS (
  SELECT db, key, field, w.value AS value, w.seq AS set_seq, w.written_at AS written_at,
    w.ttl_seconds AS ttl_seconds, del_seq
  FROM (SELECT db, key, field,
          arg_max({'value': value, 'seq': seq, 'written_at': written_at, 'ttl_seconds': ttl_seconds}, seq)
            FILTER (WHERE op = 'set') AS w,
          max(seq) FILTER (WHERE op = 'del') AS del_seq
        FROM writes GROUP BY db, key, field) x
),
key_del AS (SELECT db, key, max(del_seq) AS kd FROM per_entry WHERE field IS NULL GROUP BY db, key),
store AS (
  SELECT p.* FROM per_entry p LEFT JOIN key_del k ON p.db = k.db AND p.key = k.key
  WHERE p.set_seq IS NOT NULL AND p.set_seq > coalesce(p.del_seq, -1) AND p.set_seq > coalesce(k.kd, -1)
)"""

STORE_CONTENTS = "WITH writes AS (SELECT * FROM kv_writes)," + _STORE_STATE + """
SELECT db, key, field, value, set_seq AS seq, written_at FROM store"""

STORE_ALIVE_AT_MARCH_8 = """WITH writes AS (SELECT * FROM kv_writes WHERE written_at <= TIMESTAMPTZ '2026-03-08 00:00:00+00'),""" \
    + _STORE_STATE + """,
with_expiry AS (
  SELECT *, CASE WHEN ttl_seconds > 0 THEN written_at + to_seconds(ttl_seconds) END AS expires_at FROM store
)
SELECT db, key, field, value, expires_at FROM with_expiry
WHERE expires_at IS NULL OR expires_at > TIMESTAMPTZ '2026-03-08 00:00:00+00'"""

MEMBER_KEY_VIOLATIONS = """
SELECT row_id, 'duplicate_key' AS violation, 'user_code' AS column_name FROM member_dim
WHERE user_code IN (SELECT user_code FROM member_dim GROUP BY user_code HAVING count(*) > 1)
UNION ALL SELECT row_id, 'null', 'user_code' FROM member_dim WHERE user_code IS NULL
UNION ALL SELECT row_id, 'null', 'age_band' FROM member_dim WHERE age_band IS NULL
UNION ALL SELECT row_id, 'null', 'sex' FROM member_dim WHERE sex IS NULL"""

MEMBER_TABLE = "SELECT row_id, user_code, age_band, sex, city, updated_at FROM member_dim"

ACCESS_LOG_WITH_SITE_NAMES = """
WITH a AS (
  SELECT *, CASE WHEN regexp_full_match(trim(siteId, ' '), '-?[0-9]{1,10}')
                 THEN TRY_CAST(trim(siteId, ' ') AS INTEGER) END AS site_int
  FROM access_log WHERE userId > 7
)
SELECT strftime(make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS tss,
  userId, eventType, siteId, s.site_name AS siteName
FROM a LEFT JOIN sites s ON a.site_int = s.main_site_id"""

YOUNG_STUDENT_WEIGHTED_SCORES = """
SELECT s.id, s.name, sum(CAST(e.score1 AS DOUBLE) * 0.7 + CAST(e.score2 AS DOUBLE) * 0.3) AS total_score
FROM students s JOIN exam_scores e ON s.id = e.student_id
WHERE s.age < 20 AND e.score1 > 60 GROUP BY s.id, s.name"""

ENRICHED_IMPRESSION_LINES = """
SELECT 'joined> +I[' || concat_ws(', ', coalesce(CAST(i.log_id AS VARCHAR), 'null'),
  coalesce(strftime(i.event_ts, '%Y-%m-%d %H:%M:%S.%f'), 'null'), coalesce(i.user_id, 'null'),
  coalesce(m.age_band, 'null'), coalesce(m.sex, 'null')) || ']' AS line
FROM impressions i LEFT JOIN member_dim m ON i.user_id = m.user_code"""

_PURCHASE_LAKE = "WITH" + _MESSAGES + """,
up AS (
  SELECT b AS img, 1 AS kind_rank, true AS deleted, src_file, src_pos FROM changes
  WHERE topic = 'lakesrc.shop.purchase' AND b IS NOT NULL
    AND (op = 'd' OR (op = 'u' AND (a IS NULL OR (b->>'$.id') IS DISTINCT FROM (a->>'$.id'))))
  UNION ALL
  SELECT a, 3, false, src_file, src_pos FROM changes
  WHERE topic = 'lakesrc.shop.purchase' AND a IS NOT NULL AND op IN ('r', 'c', 'u')
),
keyed AS (
  SELECT *, CAST(to_timestamp(CAST(img->>'$.created_ms' AS BIGINT) / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS created_date,
         CAST(img->>'$.id' AS BIGINT) AS id FROM up
),
purchase_lake AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY created_date, id
                                              ORDER BY src_file DESC, src_pos DESC, kind_rank DESC) AS rn
                 FROM keyed) t WHERE rn = 1 AND NOT deleted
)"""

PURCHASE_LAKE_ROWS = _PURCHASE_LAKE + """
SELECT created_date, id, CAST(img->>'$.member_id' AS BIGINT) AS member_id,
  CAST(img->>'$.product_id' AS BIGINT) AS product_id, CAST(img->>'$.qty' AS INTEGER) AS qty,
  CAST(CAST(img->>'$.amount' AS DECIMAL(24, 6)) * 100 AS BIGINT) AS amount_cents, img->>'$.status' AS status
FROM purchase_lake"""

PURCHASE_TOTALS_BY_DAY_AND_STATUS = _PURCHASE_LAKE + """
SELECT created_date, img->>'$.status' AS status, count(*) AS purchases,
  CAST(sum(CAST(img->>'$.qty' AS INTEGER)) AS BIGINT) AS qty_total,
  CAST(sum(CAST(CAST(img->>'$.amount' AS DECIMAL(24, 6)) * 100 AS BIGINT)) AS BIGINT) AS amount_cents
FROM purchase_lake GROUP BY 1, 2"""

ROUTED_KEYED_TABLES = "WITH" + _MESSAGES + """,
routed AS (
  SELECT CASE lower(split_part(topic, '.', 2) || '_' || split_part(topic, '.', 3))
           WHEN 'shop_product' THEN 'product_lake' WHEN 'crm_member' THEN 'member_lake' END AS target,
    CAST(CASE WHEN op = 'd' THEN b->>'$.id' ELSE a->>'$.id' END AS BIGINT) AS id,
    CASE WHEN op = 'd' THEN NULL ELSE a->>'$.name' END AS name, op = 'd' AS deleted,
    CASE WHEN op = 'd' THEN 1 ELSE 2 END AS kind_rank, src_file, src_pos
  FROM changes WHERE (op = 'd' AND b IS NOT NULL) OR (op <> 'd' AND a IS NOT NULL)
)
SELECT target, id, name FROM (
  SELECT *, row_number() OVER (PARTITION BY target, id ORDER BY src_file DESC, src_pos DESC, kind_rank DESC) AS rn
  FROM routed WHERE target IS NOT NULL) t
WHERE rn = 1 AND NOT deleted"""

NATION_VALUES_TABLE = """
SELECT CAST(n_regionkey AS BIGINT) AS id, arg_max(n_name, n_nationkey) AS name, 'p' || (n_nationkey % 2) AS part
FROM nation GROUP BY n_regionkey, n_nationkey % 2"""

PRODUCT_CHANGES_SINCE_MARCH_5 = "WITH" + _MESSAGES + "," + _CHANGELOG + """
SELECT kind, CAST(img->>'$.id' AS BIGINT) AS id, CAST(img->>'$.price_cents' AS BIGINT) AS price_cents,
  CAST(img->>'$.updated_ms' AS BIGINT) AS updated_ms, src_file, src_pos
FROM changelog WHERE topic = 'lakesrc.shop.product' AND ingest_ts >= TIMESTAMPTZ '2026-03-05 00:00:00+00'"""

PRODUCT_STATE_PER_ID = "WITH" + _MESSAGES + "," + _CHANGELOG + """
SELECT id, kind, price_cents, src_file, src_pos, kind IN ('-D', '-U') AS deleted FROM (
  SELECT CAST(img->>'$.id' AS BIGINT) AS id, kind, CAST(img->>'$.price_cents' AS BIGINT) AS price_cents,
    src_file, src_pos, row_number() OVER (PARTITION BY CAST(img->>'$.id' AS BIGINT)
                                         ORDER BY src_file DESC, src_pos DESC, kind_rank DESC) AS rn
  FROM changelog WHERE topic = 'lakesrc.shop.product') t WHERE rn = 1"""

METRIC_POINTS = """
WITH p AS (
  SELECT payload_id, CAST(CAST(body AS JSON) AS JSON[]) AS arr FROM json_payloads
  WHERE kind = 'series' AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
),
s AS (SELECT payload_id, unnest(arr) AS elem, unnest(generate_series(0, len(arr) - 1)) AS series_no FROM p),
o AS (SELECT * FROM s WHERE json_type(elem) = 'OBJECT' AND json_type(elem, '$.dps') = 'OBJECT'),
k AS (SELECT payload_id, series_no, elem,
             unnest(map_entries(CAST(json_extract(elem, '$.dps') AS MAP(VARCHAR, JSON)))) AS e FROM o)
SELECT payload_id, CAST(series_no AS INTEGER) AS series_no, elem->>'$.metric' AS metric, CAST(e.key AS BIGINT) AS ts,
  TRY_CAST(json_extract_string(e.value, '$') AS DOUBLE) AS value
FROM k WHERE regexp_full_match(e.key, '-?[0-9]+') AND TRY_CAST(e.key AS BIGINT) IS NOT NULL"""

TREE_NODES = """
WITH p AS (
  SELECT payload_id, CAST(CAST(body AS JSON) AS JSON[]) AS arr FROM json_payloads
  WHERE kind = 'tree' AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
),
s AS (SELECT payload_id, unnest(arr) AS n, unnest(generate_series(0, len(arr) - 1)) AS node_no FROM p)
SELECT payload_id, CAST(node_no AS INTEGER) AS node_no, TRY_CAST(n->>'$.id' AS INTEGER) AS id,
  TRY_CAST(n->>'$.pId' AS INTEGER) AS pId, n->>'$.name' AS name, TRY_CAST(n->>'$.open' AS BOOLEAN) AS open
FROM s WHERE json_type(n) = 'OBJECT'"""

PROFILE_MAPS = "WITH" + _KV_FINAL + """
SELECT key, CASE WHEN ok THEN map_from_entries(list_transform(
                  map_entries(CAST(CAST(value AS JSON) AS MAP(VARCHAR, JSON))),
                  lambda e: {'k': e.key, 'v': json_extract_string(e.value, '$')})) END AS attrs
FROM kv_obj WHERE db = 0"""

PATCHED_MEMBERS = _CURRENT_MEMBERS.replace("WITH", "WITH" + _KV_FINAL + ",", 1) + """
SELECT m.id, m.user_code,
  CASE WHEN k.ok AND json_extract(k.value, '$.age') IS NOT NULL THEN k.value->>'$.age' ELSE m.age_band END AS age_band,
  CASE WHEN k.ok AND json_extract(k.value, '$.sex') IS NOT NULL THEN k.value->>'$.sex' ELSE m.sex END AS sex,
  coalesce(k.ok, false) AS patched
FROM members m LEFT JOIN kv_obj k ON k.db = 0 AND m.user_code = k.key"""

_PRODUCT_UPSERT_FORM = "WITH" + _MESSAGES + """,
up AS (
  SELECT b AS img, '-D' AS kind, 1 AS kind_rank, src_file, src_pos, src_ts_ms FROM changes
  WHERE topic = 'lakesrc.shop.product' AND b IS NOT NULL
    AND (op = 'd' OR (op = 'u' AND (a IS NULL OR (b->>'$.id') IS DISTINCT FROM (a->>'$.id'))))
  UNION ALL SELECT a, '+U', 3, src_file, src_pos, src_ts_ms FROM changes
  WHERE topic = 'lakesrc.shop.product' AND a IS NOT NULL AND op = 'u'
  UNION ALL SELECT a, '+I', 2, src_file, src_pos, src_ts_ms FROM changes
  WHERE topic = 'lakesrc.shop.product' AND a IS NOT NULL AND op IN ('r', 'c')
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CAST(img->>'$.id' AS BIGINT)
                                              ORDER BY src_file DESC, src_pos DESC, kind_rank DESC) AS rn FROM up) t
  WHERE rn = 1
)"""

COMPACTED_PRODUCT_BASE = _PRODUCT_UPSERT_FORM + """
SELECT CAST(img->>'$.id' AS BIGINT) AS id, img->>'$.name' AS name, CAST(img->>'$.price_cents' AS BIGINT) AS price_cents,
  CAST(img->>'$.updated_ms' AS BIGINT) AS updated_ms, src_file, src_pos, kind = '-D' AS deleted
FROM latest WHERE NOT (kind = '-D' AND src_ts_ms < 1772755200000)"""

PRODUCTS_MERGED_ON_READ = _PRODUCT_UPSERT_FORM + """
SELECT CAST(img->>'$.id' AS BIGINT) AS id, img->>'$.sku' AS sku, img->>'$.name' AS name,
  img->>'$.description' AS description, CAST(img->>'$.weight' AS DOUBLE) AS weight,
  CAST(img->>'$.price_cents' AS BIGINT) AS price_cents, CAST(img->>'$.updated_ms' AS BIGINT) AS updated_ms
FROM latest WHERE kind <> '-D'"""

PRODUCT_STATES_PER_COMMIT = "WITH" + _MESSAGES + """,
ch AS (
  SELECT CAST(ingest_ts AT TIME ZONE 'UTC' AS DATE) AS commit_date,
    CAST(CASE WHEN op = 'd' THEN b->>'$.id' ELSE a->>'$.id' END AS BIGINT) AS id,
    CASE WHEN op = 'd' THEN NULL ELSE a->>'$.name' END AS name, op = 'd' AS deleted,
    CASE WHEN op = 'd' THEN 1 ELSE 2 END AS kind_rank, src_file, src_pos
  FROM changes WHERE topic = 'lakesrc.shop.product' AND ((op = 'd' AND b IS NOT NULL) OR (op <> 'd' AND a IS NOT NULL))
),
touched AS (SELECT DISTINCT commit_date, id FROM ch)
SELECT commit_date, id, CASE WHEN s.deleted THEN NULL ELSE s.name END AS name, s.deleted AS deleted
FROM (SELECT t.commit_date, t.id, arg_max({'name': c.name, 'deleted': c.deleted},
                                           {'f': c.src_file, 'p': c.src_pos, 'r': c.kind_rank}) AS s
      FROM touched t JOIN ch c ON c.id = t.id AND c.commit_date <= t.commit_date
      GROUP BY t.commit_date, t.id) t"""

SPEC_VALIDATION = """
SELECT * FROM (VALUES ('s_ok', true, NULL), ('s_missing', false, 'missing_generator'),
  ('s_rate', false, 'null_rate_out_of_range'), ('s_len0', false, 'length_below_one'),
  ('s_len_scalar', false, 'length_on_non_collection'), ('s_type', false, 'unsupported_type'))
  AS t(spec, accepted, reason)"""

PAIR_ITEMS_OF_CURRENT_VALUES = "WITH" + _KV_FINAL + """,
items AS (
  SELECT key, unnest(string_split(value, ',')) AS item,
         unnest(generate_series(0, len(string_split(value, ',')) - 1)) AS pos
  FROM kv_last WHERE db = 1 AND value IS NOT NULL
)
SELECT key, CAST(pos AS INTEGER) AS pos, split_part(item, '=', 1) AS name, substr(item, strpos(item, '=') + 1) AS value
FROM items WHERE strpos(item, '=') > 0"""

PURCHASE_VALUE_BY_STATUS = "WITH" + _MESSAGES + "," + _CHANGELOG + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY CAST(img->>'$.id' AS BIGINT)
                               ORDER BY src_file DESC, src_pos DESC, kind_rank DESC) AS rn
  FROM changelog WHERE topic = 'lakesrc.shop.purchase'
)
SELECT img->>'$.status' AS status, count(*) AS purchases,
  sum(CAST(TRY_CAST(img->>'$.amount' AS DECIMAL(24, 6)) * 100 AS BIGINT)) AS amount_cents
FROM ranked WHERE rn = 1 AND kind IN ('+I', '+U') GROUP BY 1"""
