"""Expected-result SQL (DuckDB dialect) stating what the change-capture jobs return.

Each constant is one complete query over the input tables registered as views
under their own names; tests run it and compare its rows with the Spark job's.
The shared pieces below are plain text joined into those constants.
"""

# One row per message id (first landing), parsed as JSON when it is an object;
# the envelope is the 'payload' object when there is one.
_MESSAGES = """
msgs AS (
  SELECT topic, kafka_partition, kafka_offset, f.msg_key AS msg_key, f.value AS value, ingest_ts
  FROM (SELECT topic, kafka_partition, kafka_offset, min(ingest_ts) AS ingest_ts,
               arg_min({'msg_key': msg_key, 'value': value}, ingest_ts) AS f
        FROM change_events GROUP BY topic, kafka_partition, kafka_offset) g
),
objs AS (
  SELECT m.*, CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN json_extract(j, '$.payload') ELSE j END AS e,
         coalesce(json_type(j, '$.payload') = 'OBJECT', false) AS wrapped
  FROM (SELECT *, CAST(value AS JSON) AS j FROM msgs
        WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END) m
),
changes AS (
  SELECT *, e->>'$.op' AS op, e->>'$.source.db' AS db, e->>'$.source.table' AS tbl,
         e->>'$.source.file' AS src_file, CAST(e->>'$.source.pos' AS BIGINT) AS src_pos,
         CAST(e->>'$.source.ts_ms' AS BIGINT) AS src_ts_ms,
         CASE WHEN json_type(e, '$.before') = 'OBJECT' THEN json_extract(e, '$.before') END AS b,
         CASE WHEN json_type(e, '$.after') = 'OBJECT' THEN json_extract(e, '$.after') END AS a
  FROM objs WHERE e->>'$.op' IN ('r', 'c', 'u', 'd') AND json_type(e, '$.source') = 'OBJECT'
)"""

# Changelog rows: one per needed, non-null image, with a rank ordering kinds at one position.
_CHANGELOG = """
changelog AS (
  SELECT *, '+I' AS kind, 2 AS kind_rank, a AS img FROM changes WHERE op IN ('r', 'c') AND a IS NOT NULL
  UNION ALL SELECT *, '-U', 0, b FROM changes WHERE op = 'u' AND b IS NOT NULL
  UNION ALL SELECT *, '+U', 3, a FROM changes WHERE op = 'u' AND a IS NOT NULL
  UNION ALL SELECT *, '-D', 1, b FROM changes WHERE op = 'd' AND b IS NOT NULL
)"""

_PRODUCT_FIELDS = """CAST(img->>'$.id' AS BIGINT) AS id, img->>'$.sku' AS sku, img->>'$.name' AS name,
  img->>'$.description' AS description, CAST(img->>'$.weight' AS DOUBLE) AS weight,
  CAST(img->>'$.price_cents' AS BIGINT) AS price_cents, CAST(img->>'$.updated_ms' AS BIGINT) AS updated_ms"""


def _current(topic: str, fields: str) -> str:
    return f"""
current_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY CAST(img->>'$.id' AS BIGINT)
                                 ORDER BY src_file DESC, src_pos DESC, kind_rank DESC) AS rn
    FROM changelog WHERE topic = '{topic}') t
  WHERE rn = 1 AND kind IN ('+I', '+U')
),
current_typed AS (SELECT {fields}, src_file, src_pos, db, tbl, src_ts_ms FROM current_rows)"""


_MEMBER_FIELDS = """CAST(img->>'$.id' AS BIGINT) AS id, img->>'$.user_code' AS user_code, img->>'$.name' AS name,
  img->>'$.age_band' AS age_band, img->>'$.sex' AS sex, img->>'$.city' AS city"""

CHANGELOG_OF_PRODUCTS = "WITH" + _MESSAGES + "," + _CHANGELOG + f"""
SELECT kind, {_PRODUCT_FIELDS}, src_file, src_pos FROM changelog WHERE topic = 'lakesrc.shop.product'"""

ENVELOPE_COLUMNS_PER_MESSAGE = "WITH" + _MESSAGES + """
SELECT topic, kafka_partition, kafka_offset, op, db, tbl,
  CAST(CASE WHEN a IS NOT NULL THEN a->>'$.id' ELSE b->>'$.id' END AS BIGINT) AS record_id,
  src_ts_ms, e->>'$.source.snapshot' AS snapshot, src_file, src_pos, CAST(e->>'$.ts_ms' AS BIGINT) AS env_ts_ms,
  wrapped, b IS NOT NULL AS has_before, a IS NOT NULL AS has_after
FROM changes"""

CHANGELOG_OF_ALL_TABLES = "WITH" + _MESSAGES + "," + _CHANGELOG + """
SELECT kind, db, tbl, CAST(img->>'$.id' AS BIGINT) AS id, src_file, src_pos,
  CAST(CASE WHEN tbl = 'purchase' THEN img->>'$.created_ms' ELSE img->>'$.updated_ms' END AS BIGINT) AS image_ms
FROM changelog"""

CURRENT_PRODUCTS = "WITH" + _MESSAGES + "," + _CHANGELOG + "," + _current("lakesrc.shop.product", _PRODUCT_FIELDS) + """
SELECT id, sku, name, description, weight, price_cents, updated_ms, src_file, src_pos FROM current_typed"""

UPSERT_STREAM_OF_PRODUCTS = "WITH" + _MESSAGES + "," + _CHANGELOG + f""",
typed AS (SELECT kind, {_PRODUCT_FIELDS}, src_file, src_pos FROM changelog WHERE topic = 'lakesrc.shop.product')
SELECT * FROM typed WHERE kind <> '-U'
UNION ALL
SELECT '-D', id, sku, name, description, weight, price_cents, updated_ms, src_file, src_pos FROM typed u
WHERE kind = '-U' AND NOT EXISTS (
  SELECT 1 FROM typed p WHERE p.kind = '+U' AND p.src_file = u.src_file AND p.src_pos = u.src_pos AND p.id = u.id)"""

RETRACT_STREAM_OF_PRODUCTS = "WITH" + _MESSAGES + "," + _CHANGELOG + f"""
SELECT kind IN ('+I', '+U') AS is_add, {_PRODUCT_FIELDS}, src_file, src_pos
FROM changelog WHERE topic = 'lakesrc.shop.product'"""

CURRENT_MEMBERS_WITH_METADATA = "WITH" + _MESSAGES + "," + _CHANGELOG + "," + _current("lakesrc.crm.member", _MEMBER_FIELDS) + """
SELECT db AS db_name, tbl AS table_name, make_timestamp(src_ts_ms * 1000) AS operation_ts,
  id, user_code, name, age_band, sex, city FROM current_typed"""

MESSAGES_PER_STARTUP_MODE = "WITH" + _MESSAGES + """,
base AS (SELECT topic, kafka_partition, kafka_offset, db, tbl,
  CAST(CASE WHEN a IS NOT NULL THEN a->>'$.id' ELSE b->>'$.id' END AS BIGINT) AS id, op, src_file, src_pos FROM changes)
SELECT 'initial' AS mode, * FROM base
UNION ALL SELECT 'earliest', * FROM base WHERE op <> 'r'
UNION ALL SELECT 'position', * FROM base
  WHERE src_file > 'binlog.000150' OR (src_file = 'binlog.000150' AND src_pos > 0)"""

SHOP_P_TABLE_MESSAGES = """
SELECT topic, kafka_partition, kafka_offset, msg_key, value, ingest_ts FROM change_events
WHERE split_part(topic, '.', 2) = 'shop' AND split_part(topic, '.', 3) <> ''
  AND regexp_full_match(split_part(topic, '.', 2) || '.' || split_part(topic, '.', 3), 'shop\\.p[a-z]*')"""

ROUTED_CHANGES = "WITH" + _MESSAGES + """
SELECT CASE lower(split_part(topic, '.', 2) || '_' || split_part(topic, '.', 3))
         WHEN 'shop_product' THEN 'product' WHEN 'crm_member' THEN 'member' ELSE 'side' END AS output,
  split_part(topic, '.', 2) AS dbName, split_part(topic, '.', 3) AS tbName,
  CAST(a->>'$.id' AS BIGINT) AS id, a->>'$.name' AS name, src_file, src_pos, kafka_partition, kafka_offset
FROM changes WHERE op <> 'd'"""

SCHEMA_CHANGE_EVENTS = "WITH" + _MESSAGES + """
SELECT e->>'$.databaseName' AS database, e->>'$.source.table' AS tbl, e->>'$.ddl' AS ddl,
  e->>'$.source.file' AS src_file, CAST(e->>'$.source.pos' AS BIGINT) AS src_pos,
  CAST(e->>'$.source.ts_ms' AS BIGINT) AS src_ts_ms
FROM objs WHERE json_type(e, '$.ddl') = 'VARCHAR' AND (json_extract(e, '$.op') IS NULL OR json_type(e, '$.op') = 'NULL')"""

FIRST_LANDING_OF_MESSAGES = "WITH" + _MESSAGES + """
SELECT topic, kafka_partition, kafka_offset, msg_key, value, ingest_ts FROM msgs"""

QUARANTINED_MESSAGES = """
WITH p AS (
  SELECT *, CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN json_extract(j, '$.payload') ELSE j END AS e
  FROM (SELECT *, CAST(value AS JSON) AS j FROM change_events
        WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END) x
)
SELECT topic, kafka_partition, kafka_offset, ingest_ts, value, 'not_json' AS reason FROM change_events
WHERE value IS NOT NULL AND NOT CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
UNION ALL
SELECT topic, kafka_partition, kafka_offset, ingest_ts, value, 'bad_envelope' FROM p
WHERE NOT (coalesce(json_type(e, '$.ddl') = 'VARCHAR', false)
           OR (coalesce(e->>'$.op' IN ('r', 'c', 'u', 'd'), false) AND coalesce(json_type(e, '$.source') = 'OBJECT', false)))"""

PURCHASE_TOPIC_FROM_OFFSETS = """
SELECT topic, kafka_partition, kafka_offset, msg_key, value, ingest_ts FROM change_events
WHERE topic = 'lakesrc.shop.purchase'
  AND (kafka_partition NOT IN (0, 1, 2) OR (kafka_partition = 0 AND kafka_offset >= 20000000000000)
       OR (kafka_partition = 1 AND kafka_offset >= 60000000000000)
       OR (kafka_partition = 2 AND kafka_offset >= 110000000000000))"""

OPERATION_TIME_IN_SHANGHAI = "WITH" + _MESSAGES + """
SELECT topic, kafka_partition, kafka_offset, make_timestamp(src_ts_ms * 1000) AS op_ts,
  make_timestamp(src_ts_ms * 1000) + INTERVAL 8 HOUR AS op_local FROM changes"""

PURCHASE_VALUE_BY_AGE_BAND = "WITH" + _MESSAGES + "," + _CHANGELOG + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, CAST(img->>'$.id' AS BIGINT)
                               ORDER BY src_file DESC, src_pos DESC, kind_rank DESC) AS rn
  FROM changelog WHERE topic IN ('lakesrc.shop.purchase', 'lakesrc.crm.member')
),
cur AS (SELECT * FROM ranked WHERE rn = 1 AND kind IN ('+I', '+U')),
p AS (SELECT CAST(img->>'$.member_id' AS BIGINT) AS member_id,
             CAST(CAST(img->>'$.amount' AS DECIMAL(24, 6)) * 100 AS BIGINT) AS cents
      FROM cur WHERE topic = 'lakesrc.shop.purchase'),
m AS (SELECT CAST(img->>'$.id' AS BIGINT) AS id, img->>'$.age_band' AS age_band
      FROM cur WHERE topic = 'lakesrc.crm.member')
SELECT m.age_band, count(*) AS purchases, CAST(sum(p.cents) AS BIGINT) AS amount_cents
FROM p LEFT JOIN m ON p.member_id = m.id GROUP BY m.age_band"""
