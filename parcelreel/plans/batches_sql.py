"""DuckDB statements of the batch-file jobs, written independently of the Spark plans."""

from parcelreel.plans.shipping_sql import pricing_steps

_ORDER_KEYS = "['order_id', 'created_at', 'city_tier', 'membership', 'payment_method', 'items']"
_ITEM_KEYS = "['seller_id', 'is_bulky', 'weight_grams', 'unit_price', 'quantity', 'discount']"
_ITEM_TYPE = (
    '[{"item_id": "VARCHAR", "seller_id": "VARCHAR", "category": "VARCHAR", "is_bulky": "BOOLEAN", '
    '"weight_grams": "BIGINT", "unit_price": "BIGINT", "quantity": "BIGINT", "discount": "BIGINT"}]'
)

# First structural fault of every record (null when clean).
_FAULTS = f"""
shape AS (
    SELECT record_id, batch_file, line_no, body, json_valid(body) AS is_json,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
    FROM order_batches
),
keyed AS (
    SELECT *, CASE WHEN is_object THEN json_keys(body) END AS keys,
           CASE WHEN is_object AND json_type(body, '$.items') = 'ARRAY'
                THEN CAST(json_extract(body, '$.items') AS JSON[]) END AS items
    FROM shape
),
item_keys AS (
    SELECT record_id, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS item FROM keyed
),
item_faults AS (
    SELECT record_id, pos,
           list_filter({_ITEM_KEYS}, lambda k: NOT list_contains(coalesce(json_keys(item), []), k))[1] AS key
    FROM item_keys
),
first_item AS (
    SELECT record_id, min(pos) AS pos, arg_min(key, pos) AS key FROM item_faults WHERE key IS NOT NULL GROUP BY record_id
),
faults AS (
    SELECT k.record_id, k.batch_file, k.line_no,
           list_filter({_ORDER_KEYS}, lambda x: NOT list_contains(k.keys, x))[1] AS missing,
           CASE WHEN NOT k.is_json THEN 'malformed'
                WHEN NOT k.is_object THEN 'not_object'
                WHEN list_filter({_ORDER_KEYS}, lambda x: NOT list_contains(k.keys, x))[1] IS NOT NULL
                     THEN 'missing:' || list_filter({_ORDER_KEYS}, lambda x: NOT list_contains(k.keys, x))[1]
                WHEN k.items IS NULL OR len(k.items) = 0 THEN 'empty_items'
                WHEN f.key IS NOT NULL THEN 'missing_item:' || f.key
           END AS fault,
           f.pos AS item_pos
    FROM keyed k LEFT JOIN first_item f USING (record_id)
)"""

# Faulty records with their first fault.
ORDER_VALIDATION = f"""WITH {_FAULTS}
SELECT record_id, batch_file, line_no, fault,
       CASE WHEN fault LIKE 'missing_item:%' THEN CAST(item_pos AS INT) END AS item_pos
FROM faults WHERE fault IS NOT NULL
"""

# Typed orders of every record that is a JSON object.
_PARSED = f"""
parsed AS (
    SELECT record_id, batch_file, line_no,
           json_extract_string(body, '$.order_id') AS order_id,
           json_extract_string(body, '$.created_at') AS created_at,
           json_extract_string(body, '$.destination_city') AS destination_city,
           json_extract_string(body, '$.city_tier') AS city_tier,
           json_extract_string(body, '$.membership') AS membership,
           json_extract_string(body, '$.payment_method') AS payment_method,
           CASE WHEN json_type(body, '$.items') = 'ARRAY'
                THEN json_transform(json_extract(body, '$.items'), '{_ITEM_TYPE}') END AS items,
           list_filter({_ORDER_KEYS}, lambda x: NOT list_contains(json_keys(body), x)) AS keys_missing
    FROM order_batches
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
)"""
ORDERS_JSON_SCAN = f"""WITH {_PARSED}
SELECT batch_file, line_no, order_id, created_at, destination_city, city_tier, membership, payment_method, items, keys_missing
FROM parsed
"""

# Records of files without any fault, priced like the order feed.
_BATCH_PRICED = f"""WITH {_FAULTS}, {_PARSED},
bad_files AS (SELECT DISTINCT batch_file FROM faults WHERE fault IS NOT NULL),
batch_orders AS (
    SELECT record_id AS order_pos, batch_file, line_no, order_id, created_at, city_tier, membership, payment_method, items
    FROM parsed WHERE batch_file NOT IN (SELECT batch_file FROM bad_files)
),
{pricing_steps("batch_orders")},
results AS (
    SELECT b.batch_file, b.line_no, p.order_id, p.status,
           CASE WHEN p.status = 'ok' THEN CAST(p.n_ship AS INT) END AS n_shipments,
           CASE WHEN p.status = 'ok' THEN p.shipments END AS shipments,
           CASE WHEN p.status = 'ok' THEN least(p.rounded_total, 200000) END AS total_shipping_fee
    FROM priced p JOIN batch_orders b USING (order_pos)
)"""
PRICE_ORDER_BATCHES = _BATCH_PRICED + "\nSELECT * FROM results\n"

# Per accepted batch file: orders, zero totals, sum of totals, unpriceable orders.
BATCH_FILE_SUMMARY = _BATCH_PRICED + """
SELECT batch_file, count(*) FILTER (WHERE status = 'ok') AS orders,
       count(*) FILTER (WHERE status = 'ok' AND total_shipping_fee = 0) AS zero_total_orders,
       coalesce(sum(total_shipping_fee) FILTER (WHERE status = 'ok'), 0)::BIGINT AS total_fees,
       count(*) FILTER (WHERE status = 'error') AS error_orders
FROM results GROUP BY batch_file
"""

# Rejected files with their first faulty line.
REJECTED_BATCH_FILES = f"""WITH {_FAULTS},
ranked AS (
    SELECT batch_file, line_no, fault, CASE WHEN fault LIKE 'missing_item:%' THEN CAST(item_pos AS INT) END AS item_pos,
           row_number() OVER (PARTITION BY batch_file ORDER BY line_no) AS r
    FROM faults WHERE fault IS NOT NULL
)
SELECT batch_file, line_no, fault, item_pos FROM ranked WHERE r = 1
"""

# Re-delivered files against their originals, line by line.
REDELIVERED_BATCH_FILES = """
WITH files AS (SELECT batch_file, count(*) AS n, min(received_at) AS received_at FROM order_batches GROUP BY batch_file),
redo AS (
    SELECT batch_file AS redo_file, left(batch_file, length(batch_file) - length('-redo.json')) || '.json' AS original_file,
           n AS redo_records, received_at AS redo_at
    FROM files WHERE suffix(batch_file, '-redo.json')
),
matching AS (
    SELECT r.redo_file, count(*) AS m
    FROM redo r JOIN order_batches a ON a.batch_file = r.redo_file
    JOIN order_batches b ON b.batch_file = r.original_file AND b.line_no = a.line_no AND b.body = a.body
    GROUP BY r.redo_file
)
SELECT r.redo_file, r.original_file, f.batch_file IS NOT NULL AS original_found, r.redo_records,
       coalesce(f.n, 0) AS original_records, coalesce(m.m, 0) AS matching_records,
       coalesce(m.m, 0) = r.redo_records AND coalesce(m.m, 0) = coalesce(f.n, 0) AS identical,
       (epoch_us(r.redo_at) - epoch_us(f.received_at)) / 3600000000 AS hours_later
FROM redo r LEFT JOIN files f ON f.batch_file = r.original_file LEFT JOIN matching m USING (redo_file)
"""

STATEMENTS = {
    "order_validation": ORDER_VALIDATION,
    "orders_json_scan": ORDERS_JSON_SCAN,
    "price_order_batches": PRICE_ORDER_BATCHES,
    "price_orders_stream": PRICE_ORDER_BATCHES,
    "batch_file_summary": BATCH_FILE_SUMMARY,
    "rejected_batch_files": REJECTED_BATCH_FILES,
    "redelivered_batch_files": REDELIVERED_BATCH_FILES,
}
