"""The reports stated as DuckDB SQL over the input tables (registered as views by name).

These statements say what a report returns in the plainest terms, row by row,
with window rankings instead of the aggregate tricks the Spark plans use.  The
test suite runs them next to the Spark plans on the same tables.
"""

from __future__ import annotations

# App-log lines decoded into typed records; ts is the receive time truncated to milliseconds.
_LOG_LINES = """
WITH raw AS (
  SELECT log_id, received_at, body, TRY_CAST(body AS JSON) AS j FROM app_logs
), lines AS (
  SELECT log_id, received_at, body, j,
         COALESCE(json_type(j) = 'OBJECT', false) AS is_object,
         json_extract_string(j, '$.type') AS type,
         json_extract_string(j, '$.mid') AS mid,
         make_timestamp(epoch_us(received_at) // 1000 * 1000) AS ts
  FROM raw
), startup_logs AS (
  SELECT log_id, mid, json_extract_string(j, '$.uid') AS uid,
         json_extract_string(j, '$.appid') AS appid, json_extract_string(j, '$.area') AS area,
         json_extract_string(j, '$.os') AS os, json_extract_string(j, '$.ch') AS ch,
         type AS log_type, json_extract_string(j, '$.vs') AS vs, ts,
         CAST(ts AS DATE) AS log_date, strftime(ts, '%H') AS log_hour
  FROM lines WHERE is_object AND type = 'startup' AND mid IS NOT NULL AND mid <> ''
), event_logs AS (
  SELECT log_id, mid, json_extract_string(j, '$.uid') AS uid,
         json_extract_string(j, '$.appid') AS appid, json_extract_string(j, '$.area') AS area,
         json_extract_string(j, '$.os') AS os, json_extract_string(j, '$.ch') AS ch,
         type AS log_type, json_extract_string(j, '$.evid') AS evid,
         json_extract_string(j, '$.pgid') AS pgid, json_extract_string(j, '$.npgid') AS npgid,
         json_extract_string(j, '$.itemid') AS itemid, ts,
         CAST(ts AS DATE) AS log_date, strftime(ts, '%H') AS log_hour
  FROM lines WHERE is_object AND type IS DISTINCT FROM 'startup' AND mid IS NOT NULL AND mid <> ''
), dau_daily AS (
  SELECT mid, uid, appid, area, os, ch, log_type, vs, log_date, log_hour, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, log_id) AS rn
    FROM startup_logs) WHERE rn = 1
), first_seen AS (
  SELECT mid, min(log_date) AS first_date FROM dau_daily GROUP BY mid
)
"""

STARTUP_LOGS = _LOG_LINES + "SELECT * FROM startup_logs"
EVENT_LOGS = _LOG_LINES + "SELECT * FROM event_logs"
LOG_REJECTS = _LOG_LINES + """
SELECT log_id, received_at,
       CASE WHEN NOT is_object THEN 'malformed' ELSE 'no_mid' END AS reason, body
FROM lines WHERE NOT is_object OR mid IS NULL OR mid = ''
"""
DAU_DAILY = _LOG_LINES + "SELECT * FROM dau_daily"
DAU_TOTAL = _LOG_LINES + """
SELECT DATE '2025-06-14' AS dt, (SELECT count(*) FROM dau_daily WHERE log_date = DATE '2025-06-14') AS dau
"""
DAU_HOURLY = _LOG_LINES + """
SELECT log_hour, count(*) AS ct FROM dau_daily WHERE log_date = DATE '2025-06-14' GROUP BY log_hour
"""
DAU_VS_YESTERDAY = _LOG_LINES + """
, hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h))
SELECT hour,
  CAST((SELECT count(*) FROM dau_daily WHERE log_date = DATE '2025-06-14' AND log_hour = hour) AS DOUBLE) AS today,
  CAST((SELECT count(*) FROM dau_daily WHERE log_date = DATE '2025-06-13' AND log_hour = hour) AS DOUBLE) AS yesterday
FROM hours
"""
NEW_DEVICES = _LOG_LINES + """
, dates AS (
  SELECT CAST(d AS DATE) AS dt FROM range((SELECT min(log_date) FROM dau_daily),
       (SELECT max(log_date) FROM dau_daily) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT dt,
  (SELECT count(*) FROM first_seen WHERE first_date = dt) AS new_mid,
  (SELECT count(*) FROM dau_daily WHERE log_date = dt) AS dau
FROM dates
"""
DAU_INCREMENTAL = _LOG_LINES + """
, cut AS (SELECT min(log_id) AS c FROM app_logs WHERE received_at >= TIMESTAMPTZ '2025-06-15 00:00:00+00')
, fresh AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, log_id) AS rn
                 FROM startup_logs WHERE log_id >= (SELECT c FROM cut)) WHERE rn = 1
)
SELECT mid, uid, appid, area, os, ch, log_type, vs, log_date, log_hour, ts FROM fresh f
WHERE NOT EXISTS (SELECT 1 FROM startup_logs s WHERE s.log_id < (SELECT c FROM cut)
                  AND s.log_date = f.log_date AND s.mid = f.mid)
"""

# Coupon windows: every [s, s+300 s) on 5 s boundaries that holds an event of the device.
_WINDOWS = _LOG_LINES + """
, spread AS (
  SELECT e.*, (epoch_us(ts) // 5000000 - k) * 5000000 AS ws
  FROM event_logs e, range(60) t(k)
), windows AS (
  SELECT mid, make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end,
    COALESCE(list_sort(list(DISTINCT uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL AND uid <> '')), []) AS uids,
    COALESCE(list_sort(list(DISTINCT itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL)), []) AS item_ids,
    list(evid ORDER BY ts, log_id) AS events,
    COALESCE(bool_or(evid = 'clickItem'), false) AS clicked
  FROM spread GROUP BY mid, ws
), alert_windows AS (
  SELECT mid, window_start, window_end, uids, item_ids, events FROM windows
  WHERE len(uids) >= 3 AND NOT clicked
)
"""
DEVICE_WINDOW_ACTIVITY = _WINDOWS + "SELECT * FROM windows"
COUPON_ALERT_WINDOWS = _WINDOWS + "SELECT * FROM alert_windows"
COUPON_ALERTS = _WINDOWS + """
SELECT alert_id, mid, uids, item_ids, events, window_end AS ts FROM (
  SELECT *, mid || '_' || CAST(epoch_ms(window_end) // 60000 AS VARCHAR) AS alert_id,
         row_number() OVER (PARTITION BY mid || '_' || CAST(epoch_ms(window_end) // 60000 AS VARCHAR)
                            ORDER BY window_end DESC) AS rn
  FROM alert_windows) WHERE rn = 1
"""

# Change feed: one row per changed row, with a helper to read a column of the after-image.
_CHANGES = """
WITH rows AS (
  SELECT e.entry_id, e.entry_type, e.table_name, e.op, e.change_ts, e.seq,
         r.row_no, r.row
  FROM binlog_entries e,
       LATERAL (SELECT unnest(e.changed_rows) AS row,
                       generate_subscripts(e.changed_rows, 1) AS row_no) r
  WHERE e.entry_type = 'ROWDATA'
), order_rows AS (
  SELECT entry_id, row_no, seq, change_ts,
    list_filter(row, lambda x: x.name = 'id')[-1].value AS id,
    list_filter(row, lambda x: x.name = 'province_id')[-1].value AS province_id,
    list_filter(row, lambda x: x.name = 'consignee')[-1].value AS consignee,
    list_filter(row, lambda x: x.name = 'order_comment')[-1].value AS order_comment,
    list_filter(row, lambda x: x.name = 'consignee_tel')[-1].value AS consignee_tel,
    list_filter(row, lambda x: x.name = 'order_status')[-1].value AS order_status,
    list_filter(row, lambda x: x.name = 'payment_way')[-1].value AS payment_way,
    list_filter(row, lambda x: x.name = 'user_id')[-1].value AS user_id,
    list_filter(row, lambda x: x.name = 'img_url')[-1].value AS img_url,
    list_filter(row, lambda x: x.name = 'total_amount')[-1].value AS total_amount,
    list_filter(row, lambda x: x.name = 'expire_time')[-1].value AS expire_time,
    list_filter(row, lambda x: x.name = 'delivery_address')[-1].value AS delivery_address,
    list_filter(row, lambda x: x.name = 'create_time')[-1].value AS create_time,
    list_filter(row, lambda x: x.name = 'operate_time')[-1].value AS operate_time,
    list_filter(row, lambda x: x.name = 'tracking_no')[-1].value AS tracking_no,
    list_filter(row, lambda x: x.name = 'parent_order_id')[-1].value AS parent_order_id,
    list_filter(row, lambda x: x.name = 'out_trade_no')[-1].value AS out_trade_no,
    list_filter(row, lambda x: x.name = 'trade_body')[-1].value AS trade_body
  FROM rows WHERE table_name = 'order_info' AND op = 'INSERT'
), order_winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, entry_id DESC, row_no DESC) AS rn
    FROM order_rows WHERE id IS NOT NULL) WHERE rn = 1
), order_checked AS (
  SELECT *,
    CASE WHEN total_amount IS NULL OR NOT regexp_full_match(total_amount, '[+-]?[0-9]+(\\.[0-9]+)?')
           THEN 'bad_amount'
         WHEN create_time IS NULL
           OR NOT regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           OR try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NULL
           THEN 'bad_create_time' END AS reason
  FROM order_winners
), orders AS (
  SELECT id, province_id, consignee, order_comment,
    CASE WHEN consignee_tel IS NULL THEN NULL
         ELSE substr(consignee_tel, 1, 3) || '****' || substr(consignee_tel, 8) END AS consignee_tel,
    order_status, payment_way, user_id, img_url,
    CAST(total_amount AS DECIMAL(18,2)) AS total_amount, expire_time, delivery_address,
    strptime(create_time, '%Y-%m-%d %H:%M:%S') AS create_time, operate_time, tracking_no,
    parent_order_id, out_trade_no, trade_body,
    CAST(strptime(create_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS create_date,
    strftime(strptime(create_time, '%Y-%m-%d %H:%M:%S'), '%H') AS create_hour,
    change_ts
  FROM order_checked WHERE reason IS NULL
), detail_rows AS (
  SELECT entry_id, row_no, seq, change_ts,
    list_filter(row, lambda x: x.name = 'id')[-1].value AS id,
    list_filter(row, lambda x: x.name = 'order_id')[-1].value AS order_id,
    list_filter(row, lambda x: x.name = 'sku_name')[-1].value AS sku_name,
    list_filter(row, lambda x: x.name = 'sku_id')[-1].value AS sku_id,
    list_filter(row, lambda x: x.name = 'order_price')[-1].value AS order_price,
    list_filter(row, lambda x: x.name = 'img_url')[-1].value AS img_url,
    list_filter(row, lambda x: x.name = 'sku_num')[-1].value AS sku_num
  FROM rows WHERE table_name = 'order_detail' AND op = 'INSERT'
), order_details AS (
  SELECT id, order_id, sku_name, sku_id, order_price,
    CASE WHEN regexp_full_match(order_price, '[+-]?[0-9]+(\\.[0-9]+)?')
         THEN CAST(order_price AS DECIMAL(18,2)) END AS sku_price,
    img_url, sku_num, change_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, entry_id DESC, row_no DESC) AS rn
        FROM detail_rows WHERE id IS NOT NULL) WHERE rn = 1
), user_changes AS (
  SELECT DISTINCT entry_id, row_no, seq, change_ts,
    list_filter(row, lambda x: x.name = 'id')[-1].value AS id,
    list_filter(row, lambda x: x.name = 'login_name')[-1].value AS login_name,
    list_filter(row, lambda x: x.name = 'user_level')[-1].value AS user_level,
    list_filter(row, lambda x: x.name = 'birthday')[-1].value AS birthday,
    list_filter(row, lambda x: x.name = 'gender')[-1].value AS gender
  FROM rows WHERE table_name = 'user_info' AND op IN ('INSERT', 'UPDATE')
), user_versions AS (
  SELECT CAST(user_id AS VARCHAR) AS id, login_name, user_level, birthday, gender,
         'snapshot' AS source, snapshot_ts AS valid_from, 0 AS src,
         NULL::BIGINT AS seq, NULL::BIGINT AS entry_id, NULL::BIGINT AS row_no
  FROM user_snapshot
  UNION ALL
  SELECT id, login_name, user_level, birthday, gender, 'change', change_ts, 1, seq, entry_id, row_no
  FROM user_changes WHERE id IS NOT NULL
), user_history AS (
  SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, login_name, user_level, birthday,
         gender, source, valid_from, lead(valid_from) OVER w AS valid_to
  FROM user_versions
  WINDOW w AS (PARTITION BY id ORDER BY src, seq, entry_id, row_no)
), user_current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn
                 FROM user_history) WHERE rn = 1
), matched AS (
  SELECT d.id AS order_detail_id, d.order_id, o.order_status, o.create_time, o.user_id,
         d.sku_id, d.sku_price, d.sku_name, o.create_date AS dt,
         o.change_ts AS o_ts, d.change_ts AS d_ts
  FROM order_details d JOIN orders o ON d.order_id = o.id
  WHERE abs(epoch_us(d.change_ts) - epoch_us(o.change_ts)) <= 600000000
)
"""

ORDER_STREAM = _CHANGES + "SELECT * EXCLUDE (change_ts) FROM orders"
ORDER_REJECTS = _CHANGES + """
SELECT id, entry_id, reason, total_amount, create_time FROM order_checked WHERE reason IS NOT NULL
"""
ORDER_DETAILS = _CHANGES + "SELECT * FROM order_details"
USER_DIM_STREAM = _CHANGES + """
SELECT id, login_name, user_level, birthday, gender, change_ts, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, entry_id DESC, row_no DESC) AS rn
  FROM user_changes WHERE id IS NOT NULL) WHERE rn = 1
"""
USER_HISTORY = _CHANGES + """
SELECT id, version, login_name, user_level, birthday, gender, valid_from, valid_to FROM user_history
"""
USER_BACKFILL = _CHANGES + """
SELECT id, login_name, user_level, birthday, gender, source, valid_from FROM user_current
"""
GMV_TOTAL = _CHANGES + """
SELECT DATE '2025-06-14' AS dt,
       CAST((SELECT sum(total_amount) FROM orders WHERE create_date = DATE '2025-06-14') AS DECIMAL(18,2)) AS gmv
"""
GMV_HOURLY = _CHANGES + """
SELECT create_hour, CAST(sum(total_amount) AS DECIMAL(18,2)) AS amount
FROM orders WHERE create_date = DATE '2025-06-14' GROUP BY create_hour
"""
PROVINCE_SALES = _CHANGES + """
SELECT o.create_date, o.province_id, p.name AS province_name, count(*) AS orders,
       CAST(sum(o.total_amount) AS DECIMAL(18,2)) AS amount
FROM orders o LEFT JOIN provinces p ON TRY_CAST(o.province_id AS INTEGER) = p.province_id
GROUP BY o.create_date, o.province_id, p.name
"""
CHANGE_FEED_AUDIT = """
SELECT entry_type, table_name, op,
  COALESCE(entry_type = 'ROWDATA' AND ((table_name = 'order_info' AND op = 'INSERT')
        OR (table_name = 'order_detail' AND op = 'INSERT')
        OR (table_name = 'user_info' AND op IN ('INSERT', 'UPDATE'))), false) AS routed,
  count(DISTINCT entry_id) AS entries, count(*) - count(DISTINCT entry_id) AS redelivered,
  (SELECT COALESCE(sum(len(changed_rows)), 0) FROM (SELECT DISTINCT ON (entry_id) * FROM binlog_entries) d
   WHERE d.entry_type IS NOT DISTINCT FROM b.entry_type AND d.table_name IS NOT DISTINCT FROM b.table_name
     AND d.op IS NOT DISTINCT FROM b.op) AS changed_rows
FROM binlog_entries b GROUP BY entry_type, table_name, op
"""
ORDER_DETAIL_MATCH = _CHANGES + """
SELECT order_detail_id, order_id, order_status, create_time, user_id, sku_id, sku_price, sku_name, dt
FROM matched
"""
ORDER_DETAIL_RECONCILE = _CHANGES + """
SELECT COALESCE(o.id, d.order_id) AS order_id, d.id AS order_detail_id,
  CASE WHEN d.id IS NULL THEN 'order_only' WHEN o.id IS NULL THEN 'detail_only'
       WHEN abs(epoch_us(d.change_ts) - epoch_us(o.change_ts)) <= 600000000 THEN 'matched'
       ELSE 'late' END AS status,
  CAST(trunc((epoch_us(d.change_ts) - epoch_us(o.change_ts)) / 1000000) AS BIGINT) AS gap_seconds
FROM order_details d FULL OUTER JOIN order_winners o ON d.order_id = o.id
"""
_AGE = """COALESCE(CAST(trunc(datediff('day',
    CASE WHEN regexp_full_match(u.birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(u.birthday AS DATE) END, m.dt) / 365) AS INTEGER), 0)"""
SALE_DETAIL = _CHANGES + f"""
SELECT m.order_detail_id, m.order_id, m.order_status, m.create_time, m.user_id, m.sku_id,
       u.gender AS user_gender, {_AGE} AS user_age, u.user_level, m.sku_price, m.sku_name, m.dt
FROM matched m LEFT JOIN user_current u ON m.user_id = u.id
"""
SALE_DETAIL_AS_OF = _CHANGES + f"""
SELECT m.order_detail_id, m.order_id, m.order_status, m.create_time, m.user_id, m.sku_id,
       u.gender AS user_gender, {_AGE} AS user_age, u.user_level, m.sku_price, m.sku_name, m.dt
FROM matched m LEFT JOIN user_history u ON m.user_id = u.id
  AND u.valid_from <= greatest(m.o_ts, m.d_ts)
  AND (u.valid_to IS NULL OR greatest(m.o_ts, m.d_ts) < u.valid_to)
"""

# Both feeds at once: the change-feed steps continue the app-log WITH list.
_BOTH = _LOG_LINES.rstrip() + ",\n" + _CHANGES.strip()[len("WITH"):]
_HOURS = ", hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h))\n"

GMV_VS_YESTERDAY = _CHANGES + _HOURS + """
SELECT hour,
  CAST(COALESCE((SELECT sum(total_amount) FROM orders
                 WHERE create_date = DATE '2025-06-14' AND create_hour = hour), 0) AS DOUBLE) AS today,
  CAST(COALESCE((SELECT sum(total_amount) FROM orders
                 WHERE create_date = DATE '2025-06-13' AND create_hour = hour), 0) AS DOUBLE) AS yesterday
FROM hours
"""
ACTIVITY_KPIS = _LOG_LINES + _HOURS + """
, dates AS (
  SELECT CAST(d AS DATE) AS dt FROM range((SELECT min(log_date) FROM startup_logs),
       (SELECT max(log_date) FROM startup_logs) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), per_hour AS (
  SELECT log_date AS dt, log_hour AS hour, count(*) AS launches, count(DISTINCT mid) AS actives
  FROM startup_logs GROUP BY ALL
), new_dau AS (
  SELECT log_date AS dt, log_hour AS hour, count(*) AS new_dau FROM dau_daily GROUP BY ALL
), new_mid AS (
  SELECT d.log_date AS dt, d.log_hour AS hour, count(*) AS new_mid
  FROM dau_daily d JOIN first_seen f ON d.mid = f.mid AND d.log_date = f.first_date GROUP BY ALL
), tiles AS (
  SELECT g.dt, g.hour, COALESCE(p.launches, 0) AS launches, COALESCE(p.actives, 0) AS actives,
         COALESCE(n.new_dau, 0) AS new_dau,
         sum(COALESCE(n.new_dau, 0)) OVER (PARTITION BY g.dt ORDER BY g.hour) AS cum_dau,
         COALESCE(m.new_mid, 0) AS new_mid
  FROM (SELECT dt, hour FROM dates, hours) g
  LEFT JOIN per_hour p USING (dt, hour) LEFT JOIN new_dau n USING (dt, hour)
  LEFT JOIN new_mid m USING (dt, hour)
)
SELECT t.dt, t.hour, t.launches, t.actives, t.new_dau, CAST(t.cum_dau AS BIGINT) AS cum_dau,
       t.new_mid, COALESCE(p.launches, 0) AS prev_launches, COALESCE(p.actives, 0) AS prev_actives,
       COALESCE(p.new_dau, 0) AS prev_new_dau, CAST(COALESCE(p.cum_dau, 0) AS BIGINT) AS prev_cum_dau,
       COALESCE(p.new_mid, 0) AS prev_new_mid
FROM tiles t LEFT JOIN tiles p ON p.dt = t.dt - INTERVAL 1 DAY AND p.hour = t.hour
"""
DAILY_TOTALS = _BOTH + """
SELECT 'dau' AS id, '新增日活' AS name,
       CAST((SELECT count(*) FROM dau_daily WHERE log_date = DATE '2025-06-14') AS DOUBLE) AS value
UNION ALL
SELECT 'new_mid', '新增设备',
       CAST((SELECT count(*) FROM first_seen WHERE first_date = DATE '2025-06-14') AS DOUBLE)
UNION ALL
SELECT 'order_amount', '新增交易额',
       CAST((SELECT sum(total_amount) FROM orders WHERE create_date = DATE '2025-06-14') AS DOUBLE)
"""
DAILY_TOTALS_ALL_DATES = _BOTH + """
, dates AS (SELECT log_date AS dt FROM dau_daily UNION SELECT create_date FROM orders)
SELECT dt,
  (SELECT count(*) FROM dau_daily WHERE log_date = dt) AS dau,
  (SELECT count(*) FROM first_seen WHERE first_date = dt) AS new_mid,
  (SELECT CAST(sum(total_amount) AS DECIMAL(18,2)) FROM orders WHERE create_date = dt) AS gmv,
  (SELECT count(*) FROM orders WHERE create_date = dt) AS orders
FROM dates
"""
HOUR_VALUE_MAP = _BOTH + """
SELECT 'dau' AS metric, log_date AS dt,
       map_from_entries(list((log_hour, CAST(ct AS DOUBLE)) ORDER BY log_hour)) AS hours
FROM (SELECT log_date, log_hour, count(*) AS ct FROM dau_daily GROUP BY ALL) GROUP BY log_date
UNION ALL
SELECT 'order_amount', create_date,
       map_from_entries(list((create_hour, CAST(amount AS DOUBLE)) ORDER BY create_hour))
FROM (SELECT create_date, create_hour, sum(total_amount) AS amount FROM orders GROUP BY ALL)
GROUP BY create_date
"""

# Search: the product-name tokenizer as one RE2 pattern built from the dictionary table
# (dictionary words longest first, then one Han character, then a letter/digit run).
_SEARCH = _CHANGES + f"""
, sale_detail AS (
  SELECT m.order_detail_id, m.order_id, m.order_status, m.create_time, m.user_id, m.sku_id,
         u.gender AS user_gender, {_AGE} AS user_age, u.user_level, m.sku_price, m.sku_name, m.dt
  FROM matched m LEFT JOIN user_current u ON m.user_id = u.id
), dict AS (
  SELECT DISTINCT lower(trim(word)) AS w FROM custom_words WHERE trim(word) <> ''
), pat AS (
  SELECT COALESCE('(?:' || string_agg(regexp_escape(w), '|' ORDER BY length(w) DESC, w) || ')|', '')
         || '\\p{{Han}}|(?:[^\\P{{L}}\\p{{Han}}]|[^\\P{{N}}\\p{{Han}}])+' AS p FROM dict
), sales AS (
  SELECT s.*, COALESCE(regexp_extract_all(lower(s.sku_name), (SELECT p FROM pat)), []) AS tokens
  FROM sale_detail s
)
"""


def _keyword_sql(keyword: str = "phone", report_date: str = "2025-06-14") -> str:
    """Hits, facets and shares of one keyword on one date, as WITH steps."""
    k = keyword.replace("'", "''")
    return f"""
, q AS (SELECT list_distinct(COALESCE(regexp_extract_all(lower('{k}'), (SELECT p FROM pat)), []))
               AS toks)
, corpus AS (SELECT * FROM sales WHERE dt = DATE '{report_date}')
, hits AS (SELECT c.* FROM corpus c, q WHERE len(q.toks) > 0 AND list_has_all(c.tokens, q.toks))
, facets AS (
  SELECT * FROM (
    SELECT 'user_age' AS facet, CAST(user_age AS VARCHAR) AS bucket, count(*) AS hits,
           CAST(row_number() OVER (ORDER BY count(*) DESC, user_age) AS INTEGER) AS rank
    FROM hits GROUP BY user_age) WHERE rank <= 120
  UNION ALL
  SELECT * FROM (
    SELECT 'user_gender' AS facet, user_gender AS bucket, count(*) AS hits,
           CAST(row_number() OVER (ORDER BY count(*) DESC, user_gender) AS INTEGER) AS rank
    FROM hits WHERE user_gender IS NOT NULL GROUP BY user_gender) WHERE rank <= 2
)
, total AS (SELECT count(*) AS t FROM hits)
, counts AS (
  SELECT COALESCE(sum(hits) FILTER (WHERE facet = 'user_age' AND TRY_CAST(bucket AS INT) < 20), 0) AS c0,
         COALESCE(sum(hits) FILTER (WHERE facet = 'user_age' AND TRY_CAST(bucket AS INT) >= 20
                                    AND TRY_CAST(bucket AS INT) < 30), 0) AS c1,
         COALESCE(sum(hits) FILTER (WHERE facet = 'user_age' AND TRY_CAST(bucket AS INT) >= 30), 0) AS c2,
         COALESCE(sum(hits) FILTER (WHERE facet = 'user_gender' AND bucket = 'M'), 0) AS c3,
         COALESCE(sum(hits) FILTER (WHERE facet = 'user_gender' AND bucket = 'F'), 0) AS c4
  FROM facets
)
, shares AS (
  SELECT t AS total,
    CASE WHEN t > 0 AND c0 > 0 THEN floor(c0 * 1000.0 / t + 0.5) / 10 ELSE 0.0 END AS s0,
    CASE WHEN t > 0 AND c1 > 0 THEN floor(c1 * 1000.0 / t + 0.5) / 10 ELSE 0.0 END AS s1,
    CASE WHEN t > 0 AND c2 > 0 THEN floor(c2 * 1000.0 / t + 0.5) / 10 ELSE 0.0 END AS s2,
    CASE WHEN t > 0 AND c3 > 0 THEN floor(c3 * 1000.0 / t + 0.5) / 10 ELSE 0.0 END AS s3,
    CASE WHEN t > 0 AND c4 > 0 THEN floor(c4 * 1000.0 / t + 0.5) / 10 ELSE 0.0 END AS s4
  FROM total, counts
)
, stats AS (SELECT count(*) AS n, avg(len(tokens)) AS avgdl FROM corpus)
, scored AS (
  SELECT h.order_detail_id, h.sku_name,
    (SELECT sum(ln(1 + (stats.n - df.c + 0.5) / (df.c + 0.5)) * tf * 2.2
                / (tf + 1.2 * (0.25 + 0.75 * len(h.tokens) / stats.avgdl)))
     FROM (SELECT unnest(q.toks) AS t) qt,
          LATERAL (SELECT len(list_filter(h.tokens, lambda x: x = qt.t)) AS tf) tfs,
          LATERAL (SELECT count(*) AS c FROM corpus c2 WHERE list_contains(c2.tokens, qt.t)) df
    ) AS score
  FROM hits h, q, stats
)
, ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY score DESC, order_detail_id) AS INTEGER) AS rank, *
  FROM scored
)
"""


SKU_NAME_TOKENS = _SEARCH + "SELECT id AS order_detail_id, sku_name, " \
    "COALESCE(regexp_extract_all(lower(sku_name), (SELECT p FROM pat)), []) AS tokens " \
    "FROM order_details"
SALE_SEARCH_HITS = _SEARCH + _keyword_sql() + """
SELECT order_detail_id, order_id, user_id, sku_id, sku_name, user_gender, user_age, user_level,
       sku_price, dt FROM hits
"""
SALE_FACETS = _SEARCH + _keyword_sql() + "SELECT facet, bucket, hits, rank FROM facets"
KEYWORD_SHARES = _SEARCH + _keyword_sql() + """
SELECT '用户年龄占比' AS title, '20岁以下' AS name, s0 AS value FROM shares
UNION ALL SELECT '用户年龄占比', '20岁到30岁', s1 FROM shares
UNION ALL SELECT '用户年龄占比', '30岁以上', s2 FROM shares
UNION ALL SELECT '用户性别占比', '男', s3 FROM shares
UNION ALL SELECT '用户性别占比', '女', s4 FROM shares
"""
SALE_SEARCH_RANKED = _SEARCH + _keyword_sql() + """
SELECT rank, order_detail_id, sku_name, score FROM ranked WHERE rank BETWEEN 1 AND 10
"""
SALE_REPORT = _SEARCH + _keyword_sql() + """
SELECT total,
  COALESCE((SELECT list(order_detail_id ORDER BY rank) FROM ranked WHERE rank <= 10), [])
    AS detail,
  [{'name': '20岁以下', 'value': s0}, {'name': '20岁到30岁', 'value': s1},
   {'name': '30岁以上', 'value': s2}] AS age_shares,
  [{'name': '男', 'value': s3}, {'name': '女', 'value': s4}] AS gender_shares
FROM shares
"""
KEYWORD_DAILY_SHARES = _SEARCH + """
, q AS (SELECT list_distinct(COALESCE(regexp_extract_all('phone', (SELECT p FROM pat)), [])) AS toks)
, hits AS (SELECT s.* FROM sales s, q WHERE len(q.toks) > 0 AND list_has_all(s.tokens, q.toks))
, ages AS (
  SELECT dt, user_age, count(*) AS c,
         row_number() OVER (PARTITION BY dt ORDER BY count(*) DESC, user_age) AS r
  FROM hits GROUP BY dt, user_age
), genders AS (
  SELECT dt, user_gender, count(*) AS c,
         row_number() OVER (PARTITION BY dt ORDER BY count(*) DESC, user_gender) AS r
  FROM hits WHERE user_gender IS NOT NULL GROUP BY dt, user_gender
), per_day AS (
  SELECT d.dt, (SELECT count(*) FROM hits h WHERE h.dt = d.dt) AS t,
    COALESCE((SELECT sum(c) FROM ages a WHERE a.dt = d.dt AND r <= 120 AND user_age < 20), 0) AS c0,
    COALESCE((SELECT sum(c) FROM ages a WHERE a.dt = d.dt AND r <= 120 AND user_age >= 20
              AND user_age < 30), 0) AS c1,
    COALESCE((SELECT sum(c) FROM ages a WHERE a.dt = d.dt AND r <= 120 AND user_age >= 30), 0) AS c2,
    COALESCE((SELECT sum(c) FROM genders g WHERE g.dt = d.dt AND r <= 2 AND user_gender = 'M'), 0)
      AS c3,
    COALESCE((SELECT sum(c) FROM genders g WHERE g.dt = d.dt AND r <= 2 AND user_gender = 'F'), 0)
      AS c4
  FROM (SELECT DISTINCT dt FROM sales) d
)
SELECT dt, t AS total,
  CASE WHEN t > 0 AND c0 > 0 THEN floor(c0 * 1000.0 / t + 0.5) / 10 ELSE 0.0 END AS under_20,
  CASE WHEN t > 0 AND c1 > 0 THEN floor(c1 * 1000.0 / t + 0.5) / 10 ELSE 0.0 END AS age_20_29,
  CASE WHEN t > 0 AND c2 > 0 THEN floor(c2 * 1000.0 / t + 0.5) / 10 ELSE 0.0 END AS age_30_plus,
  CASE WHEN t > 0 AND c3 > 0 THEN floor(c3 * 1000.0 / t + 0.5) / 10 ELSE 0.0 END AS male,
  CASE WHEN t > 0 AND c4 > 0 THEN floor(c4 * 1000.0 / t + 0.5) / 10 ELSE 0.0 END AS female
FROM per_day
"""

DAU_BY_CHANNEL = _LOG_LINES + """
SELECT log_date, ch, vs, count(*) AS dau FROM dau_daily GROUP BY ALL
"""
ALERT_DEVICE_DAILY = _WINDOWS + """
, alerts AS (
  SELECT mid, uids, item_ids, window_end AS ts FROM (
    SELECT *, row_number() OVER (PARTITION BY mid, epoch_ms(window_end) // 60000
                                 ORDER BY window_end DESC) AS rn
    FROM alert_windows) WHERE rn = 1
)
SELECT mid, CAST(ts AS DATE) AS dt, count(*) AS alerts,
       len(list_distinct(flatten(list(uids)))) AS accounts,
       len(list_distinct(flatten(list(item_ids)))) AS items,
       min(ts) AS first_alert, max(ts) AS last_alert
FROM alerts GROUP BY ALL
"""
ORDER_STATUS_DAILY = _CHANGES + """
, status_rows AS (
  SELECT entry_id, row_no, seq,
         list_filter(row, lambda x: x.name = 'id')[-1].value AS id,
         list_filter(row, lambda x: x.name = 'order_status')[-1].value AS order_status
  FROM rows WHERE table_name = 'order_info' AND op IN ('INSERT', 'UPDATE')
), latest AS (
  SELECT id, order_status FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, entry_id DESC, row_no DESC) AS rn
    FROM status_rows WHERE id IS NOT NULL) WHERE rn = 1
)
SELECT o.create_date, l.order_status, count(*) AS orders,
       CAST(sum(o.total_amount) AS DECIMAL(18,2)) AS amount
FROM orders o LEFT JOIN latest l ON o.id = l.id GROUP BY ALL
"""
AREA_DAU_DAILY = _LOG_LINES + r"""
SELECT log_date AS dt, lower(regexp_replace(area, '^\s+|\s+$', '', 'g')) AS area, count(*) AS dau
FROM dau_daily GROUP BY ALL
"""
SALE_DETAIL_DAILY_SUMMARY = _CHANGES + """
SELECT m.dt, count(*) AS lines, count(DISTINCT m.user_id) AS buyers,
       CAST(sum(m.sku_price * CASE WHEN regexp_full_match(d.sku_num, '[+-]?[0-9]+')
                                   THEN CAST(d.sku_num AS DECIMAL(18,0)) END) AS DECIMAL(18,2)) AS revenue,
       floor(count(*) FILTER (u.id IS NULL) * 1000.0::DOUBLE / count(*) + 0.5) / 10 AS unknown_share
FROM matched m JOIN order_details d ON d.id = m.order_detail_id LEFT JOIN user_current u ON u.id = m.user_id
GROUP BY m.dt
"""

DEVICE_RETENTION = _LOG_LINES + """
, cohorts AS (SELECT first_date AS cohort, count(*) AS devices FROM first_seen GROUP BY ALL)
, grid AS (
  SELECT cohort, devices, CAST(n AS INTEGER) AS day_no FROM cohorts, range(10000) t(n)
  WHERE cohort + CAST(n AS INTEGER) <= (SELECT max(log_date) FROM dau_daily)
), returns AS (
  SELECT f.first_date AS cohort, d.log_date - f.first_date AS day_no, d.mid FROM dau_daily d JOIN first_seen f USING (mid)
)
SELECT g.cohort, g.day_no, g.devices, count(r.mid) AS active, floor(count(r.mid) * 1000.0::DOUBLE / g.devices + 0.5) / 10 AS share
FROM grid g LEFT JOIN returns r ON r.cohort = g.cohort AND r.day_no = g.day_no GROUP BY g.cohort, g.day_no, g.devices
"""
PURCHASE_FUNNEL = _BOTH + """
, acts AS (SELECT log_date AS dt, uid, ts, evid FROM event_logs WHERE uid <> '')
, started AS (SELECT log_date AS dt, uid, min(ts) AS t FROM startup_logs WHERE uid <> '' GROUP BY ALL)
, clicked AS (SELECT dt, uid, min(a.ts) AS t FROM acts a JOIN started s USING (dt, uid) WHERE evid = 'clickItem' AND a.ts >= s.t GROUP BY ALL)
, carted AS (SELECT dt, uid, min(a.ts) AS t FROM acts a JOIN clicked s USING (dt, uid) WHERE evid = 'addCart' AND a.ts >= s.t GROUP BY ALL)
, ordered AS (SELECT c.dt, c.uid, sum(o.total_amount) AS amount FROM orders o JOIN carted c ON o.user_id = c.uid AND o.create_date = c.dt
              WHERE o.create_time >= c.t GROUP BY ALL)
SELECT dt, count(*) AS started, count(c.uid) AS clicked, count(k.uid) AS carted, count(o.uid) AS ordered,
       CAST(sum(o.amount) AS DECIMAL(18,2)) AS amount
FROM started LEFT JOIN clicked c USING (dt, uid) LEFT JOIN carted k USING (dt, uid) LEFT JOIN ordered o USING (dt, uid) GROUP BY dt
"""
BOUGHT_TOGETHER = _CHANGES + """
, items AS (SELECT DISTINCT order_id, sku_id FROM order_details WHERE order_id IS NOT NULL AND sku_id IS NOT NULL)
, each AS (SELECT sku_id, count(*) AS n FROM items GROUP BY ALL)
, pairs AS (SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS baskets FROM items a JOIN items b USING (order_id)
            WHERE a.sku_id < b.sku_id GROUP BY ALL)
SELECT p.sku_a, p.sku_b, p.baskets, a.n AS baskets_a, b.n AS baskets_b,
       p.baskets::DOUBLE * (SELECT count(DISTINCT order_id) FROM items) / (a.n::DOUBLE * b.n) AS lift
FROM pairs p JOIN each a ON a.sku_id = p.sku_a JOIN each b ON b.sku_id = p.sku_b
"""
# Accounts reach each other over shared devices; the search adds pairs until none is new.
COUPON_ABUSE_RINGS = "WITH RECURSIVE" + (_WINDOWS.rstrip() + ",\n" + _CHANGES.strip()[len("WITH"):]).lstrip()[len("WITH"):] + """
, coupon_alerts AS (
  SELECT DISTINCT ON (mid, epoch_ms(window_end) // 60000) mid, uids FROM alert_windows
  ORDER BY mid, epoch_ms(window_end) // 60000, window_end DESC
), links AS (SELECT mid, unnest(uids) AS uid FROM coupon_alerts)
, steps AS (SELECT DISTINCT a.mid AS a, b.mid AS b FROM links a JOIN links b USING (uid))
, reached(a, b) AS (SELECT a, b FROM steps UNION SELECT r.a, s.b FROM reached r JOIN steps s ON r.b = s.a)
, rings AS (SELECT a AS mid, min(b) AS ring_id FROM reached GROUP BY ALL)
, sizes AS (SELECT ring_id, count(DISTINCT mid) AS ring_devices, count(DISTINCT uid) AS ring_accounts
            FROM links JOIN rings USING (mid) GROUP BY ALL)
SELECT l.uid, r.ring_id, s.ring_devices, s.ring_accounts, count(*) AS alerts,
       (SELECT count(*) FROM orders o WHERE o.user_id = l.uid) AS orders,
       CAST((SELECT sum(total_amount) FROM orders o WHERE o.user_id = l.uid) AS DECIMAL(18,2)) AS amount
FROM links l JOIN rings r USING (mid) JOIN sizes s USING (ring_id) GROUP BY l.uid, r.ring_id, s.ring_devices, s.ring_accounts
"""
STORED_DASHBOARD = _BOTH + _HOURS + """
, series AS (
  SELECT 'dau' AS metric, log_date AS dt, log_hour AS hour, 1::DECIMAL(18,2) AS value FROM dau_daily
  UNION ALL SELECT 'order_amount', create_date, create_hour, total_amount FROM orders
), figures AS (
  SELECT metric, h.hour,
    (SELECT sum(value) FROM series s WHERE s.metric = m.metric AND s.hour = h.hour AND dt = DATE '2025-06-14') AS today,
    (SELECT sum(value) FROM series s WHERE s.metric = m.metric AND s.hour = h.hour AND dt = DATE '2025-06-13') AS yesterday,
    (SELECT sum(value) FROM series s WHERE s.metric = m.metric AND dt = DATE '2025-06-14') AS total
  FROM (VALUES ('dau'), ('order_amount')) m(metric), hours h
)
SELECT metric, hour, COALESCE(today, 0)::DOUBLE AS today, COALESCE(yesterday, 0)::DOUBLE AS yesterday,
       (CASE WHEN metric = 'dau' THEN COALESCE(total, 0) ELSE total END)::DOUBLE AS total FROM figures
"""
PAYMENT_RECONCILE = _CHANGES + """
, payment_rows AS (
  SELECT seq, entry_id, row_no,
    list_filter(row, lambda x: x.name = 'id')[-1].value AS id,
    list_filter(row, lambda x: x.name = 'order_id')[-1].value AS order_id,
    list_filter(row, lambda x: x.name = 'total_amount')[-1].value AS amount
  FROM rows WHERE table_name = 'payment_info' AND op = 'INSERT'
), payments AS (
  SELECT order_id, CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(amount AS DECIMAL(18,2)) END AS amount
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, entry_id DESC, row_no DESC) AS rn
        FROM payment_rows WHERE id IS NOT NULL) WHERE rn = 1
), paid AS (SELECT order_id, count(*) AS n, count(*) - count(amount) AS bad, sum(amount) AS amount FROM payments GROUP BY order_id)
SELECT COALESCE(o.id, p.order_id) AS order_id,
  CASE WHEN o.id IS NULL THEN 'no_order' WHEN p.n IS NULL THEN 'unpaid' WHEN p.bad > 0 THEN 'bad_amount'
       WHEN p.amount = o.total_amount THEN 'paid' WHEN p.amount < o.total_amount THEN 'underpaid' ELSE 'overpaid' END AS status,
  o.total_amount AS order_amount, CAST(p.amount AS DECIMAL(18,2)) AS paid_amount, COALESCE(p.n, 0) AS payments
FROM orders o FULL JOIN paid p ON p.order_id = o.id
"""
# A visit begins with each line that follows the one before by more than 30 minutes.
APP_SESSIONS = _LOG_LINES + """
, acts AS (
  SELECT mid, COALESCE(uid, '') AS account, ts, log_id, true AS is_start, NULL AS pgid, NULL AS npgid, NULL AS itemid FROM startup_logs
  UNION ALL SELECT mid, COALESCE(uid, ''), ts, log_id, false, pgid, npgid, itemid FROM event_logs
), marked AS (
  SELECT *, COALESCE(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY mid, account ORDER BY ts, log_id)) > 1800000000, true) AS begins
  FROM acts
), numbered AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY mid, account ORDER BY ts, log_id ROWS UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT mid, nullif(account, '') AS uid, min(ts) AS started_at, max(ts) AS ended_at, count(*) FILTER (is_start) AS startups,
  count(*) FILTER (NOT is_start) AS events, count(DISTINCT itemid) AS items,
  first(pgid ORDER BY ts, log_id) FILTER (pgid IS NOT NULL) AS entry_page,
  last(npgid ORDER BY ts, log_id) FILTER (npgid IS NOT NULL) AS exit_page
FROM numbered GROUP BY mid, account, visit
"""
CHANNEL_VALUE = _BOTH + """
, won AS (
  SELECT DISTINCT ON (uid) uid, ts, log_date AS dt, ch FROM startup_logs WHERE uid <> '' ORDER BY uid, ts, log_id
), bought AS (
  SELECT w.uid, count(*) AS orders, sum(o.total_amount) AS amount FROM won w JOIN orders o ON o.user_id = w.uid AND o.create_time >= w.ts
  GROUP BY w.uid
)
SELECT dt, ch, count(*) AS accounts, count(b.uid) AS buyers, CAST(COALESCE(sum(b.orders), 0) AS BIGINT) AS orders,
  CAST(sum(b.amount) AS DECIMAL(18,2)) AS amount
FROM won LEFT JOIN bought b USING (uid) GROUP BY dt, ch
"""
BUYER_SEGMENTS = _CHANGES + """
, buyers AS (
  SELECT user_id, max(create_date) AS last_order, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(18,2)) AS amount
  FROM orders WHERE user_id <> '' GROUP BY user_id
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS recency,
  CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency,
  CAST(1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS INTEGER) AS value
FROM buyers
"""
PRODUCT_RECOMMENDATIONS = _CHANGES + """
, bought AS (
  SELECT DISTINCT o.user_id, d.sku_id FROM order_details d JOIN orders o ON d.order_id = o.id WHERE o.user_id <> '' AND d.sku_id <> ''
), each AS (SELECT sku_id, count(*) AS n FROM bought GROUP BY ALL)
, pairs AS (SELECT a.sku_id AS a, b.sku_id AS b, count(*) AS both FROM bought a JOIN bought b USING (user_id) WHERE a.sku_id <> b.sku_id GROUP BY ALL)
, near AS (
  SELECT p.a, p.b, p.both / sqrt(x.n * y.n) AS similarity FROM pairs p JOIN each x ON x.sku_id = p.a JOIN each y ON y.sku_id = p.b
  QUALIFY row_number() OVER (PARTITION BY p.a ORDER BY round(p.both / sqrt(x.n * y.n), 12) DESC, p.b) <= 50
), scores AS (
  SELECT u.user_id, n.b AS sku_id, sum(n.similarity) AS score FROM bought u JOIN near n ON n.a = u.sku_id
  WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.user_id = u.user_id AND o.sku_id = n.b) GROUP BY ALL
)
SELECT user_id, CAST(row_number() OVER best AS INTEGER) AS rank, sku_id, score FROM scores
WINDOW best AS (PARTITION BY user_id ORDER BY round(score, 10) DESC, sku_id) QUALIFY row_number() OVER best <= 10
"""

BY_QUERY = {
    "app_sessions": APP_SESSIONS,
    "channel_value": CHANNEL_VALUE,
    "buyer_segments": BUYER_SEGMENTS,
    "product_recommendations": PRODUCT_RECOMMENDATIONS,
    "payment_reconcile": PAYMENT_RECONCILE,
    "startup_logs": STARTUP_LOGS,
    "event_logs": EVENT_LOGS,
    "log_rejects": LOG_REJECTS,
    "dau_daily": DAU_DAILY,
    "dau_total": DAU_TOTAL,
    "dau_hourly": DAU_HOURLY,
    "dau_vs_yesterday": DAU_VS_YESTERDAY,
    "new_devices": NEW_DEVICES,
    "dau_incremental": DAU_INCREMENTAL,
    "device_window_activity": DEVICE_WINDOW_ACTIVITY,
    "coupon_alert_windows": COUPON_ALERT_WINDOWS,
    "coupon_alerts": COUPON_ALERTS,
    "order_stream": ORDER_STREAM,
    "order_rejects": ORDER_REJECTS,
    "order_details": ORDER_DETAILS,
    "user_dim_stream": USER_DIM_STREAM,
    "user_history": USER_HISTORY,
    "user_backfill": USER_BACKFILL,
    "gmv_total": GMV_TOTAL,
    "gmv_hourly": GMV_HOURLY,
    "province_sales": PROVINCE_SALES,
    "change_feed_audit": CHANGE_FEED_AUDIT,
    "order_detail_match": ORDER_DETAIL_MATCH,
    "order_detail_reconcile": ORDER_DETAIL_RECONCILE,
    "sale_detail": SALE_DETAIL,
    "sale_detail_as_of": SALE_DETAIL_AS_OF,
    "gmv_vs_yesterday": GMV_VS_YESTERDAY,
    "activity_kpis": ACTIVITY_KPIS,
    "daily_totals": DAILY_TOTALS,
    "daily_totals_all_dates": DAILY_TOTALS_ALL_DATES,
    "hour_value_map": HOUR_VALUE_MAP,
    "sku_name_tokens": SKU_NAME_TOKENS,
    "sale_search_hits": SALE_SEARCH_HITS,
    "sale_facets": SALE_FACETS,
    "keyword_shares": KEYWORD_SHARES,
    "sale_search_ranked": SALE_SEARCH_RANKED,
    "sale_report": SALE_REPORT,
    "keyword_daily_shares": KEYWORD_DAILY_SHARES,
    "dau_by_channel": DAU_BY_CHANNEL,
    "alert_device_daily": ALERT_DEVICE_DAILY,
    "order_status_daily": ORDER_STATUS_DAILY,
    "area_dau_daily": AREA_DAU_DAILY,
    "sale_detail_daily_summary": SALE_DETAIL_DAILY_SUMMARY,
    "device_retention": DEVICE_RETENTION,
    "purchase_funnel": PURCHASE_FUNNEL,
    "bought_together": BOUGHT_TOGETHER,
    "coupon_abuse_rings": COUPON_ABUSE_RINGS,
    "stored_dashboard": STORED_DASHBOARD,
}
