"""DuckDB statements of the shipping jobs, written independently of the Spark plans.

They run over views named after the input tables and state what each job
returns; the tests compare every Spark job with its statement.
"""



def pricing_steps(source: str) -> str:
    """The pricing steps as CTEs (without WITH) over an order relation named ``source``.

    ``source`` has order_pos (unique), order_id, created_at, city_tier,
    membership, payment_method and items.
    """
    return _STEPS.replace("shop_orders", source)


# Shared steps: line items, shipments, net amounts, business time and fees.
_STEPS = r"""
lines AS (
    SELECT order_pos, generate_subscripts(items, 1) - 1 AS item_pos, unnest(items) AS it
    FROM shop_orders
),
ship AS (
    SELECT order_pos, it.seller_id AS seller_id, min(item_pos) AS first_pos, count(*) AS n_items,
           list(item_pos ORDER BY item_pos) AS item_positions,
           sum(it.weight_grams * it.quantity) AS w_sum,
           count(*) FILTER (WHERE it.weight_grams IS NULL OR it.quantity IS NULL) AS w_nulls,
           bool_or(coalesce(it.is_bulky, false)) AS bulky,
           count(*) FILTER (WHERE it.is_bulky) AS n_bulky
    FROM lines GROUP BY order_pos, it.seller_id
),
net AS (
    SELECT order_pos, count(*) AS n_items,
           CASE WHEN count(*) FILTER (WHERE it.unit_price IS NULL OR it.quantity IS NULL OR it.discount IS NULL) > 0
                THEN NULL ELSE sum(it.unit_price * it.quantity - it.discount) END AS net_amount
    FROM lines GROUP BY order_pos
),
parts AS (
    SELECT *,
           regexp_matches(created_at, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$') AS m,
           regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$',
                          ['d', 'hh', 'mi', 'sec', 'frac', 'off']) AS g
    FROM shop_orders
),
clock AS (
    SELECT *,
           CASE WHEN m AND TRY_CAST(g.hh AS INT) <= 23
                THEN try_cast(g.d || ' ' || g.hh || ':' || g.mi || CASE WHEN g.sec = '' THEN ':00' ELSE g.sec END AS TIMESTAMP)
           END AS naive,
           CASE WHEN g.off = 'Z' THEN 0
                WHEN g.off <> '' AND TRY_CAST(substr(g.off, 2, 2) AS INT) <= 23 AND TRY_CAST(substr(g.off, 5, 2) AS INT) <= 59
                THEN (CASE WHEN substr(g.off, 1, 1) = '-' THEN -1 ELSE 1 END)
                     * (TRY_CAST(substr(g.off, 2, 2) AS INT) * 60 + TRY_CAST(substr(g.off, 5, 2) AS INT))
           END AS off_min
    FROM parts
),
orders AS (
    SELECT c.order_pos, c.order_id, c.created_at, c.city_tier, c.membership, c.payment_method,
           coalesce(len(c.items), 0) > 0 AS has_items, n.n_items, n.net_amount,
           coalesce(c.membership = 'plus', false) AS is_plus,
           CASE c.city_tier WHEN 'tehran' THEN 25000 WHEN 'provincial_capital' THEN 35000 ELSE 50000 END AS base,
           CASE WHEN c.payment_method = 'online' THEN 0 ELSE 10000 END AS pay,
           CASE WHEN coalesce(c.g.off, '') = '' THEN c.naive
                WHEN c.off_min IS NOT NULL
                THEN timezone('Asia/Tehran', timezone('UTC', c.naive - to_minutes(c.off_min)))
           END AS local_time
    FROM clock c LEFT JOIN net n USING (order_pos)
),
judged AS (
    SELECT *, is_plus OR net_amount >= 500000 AS free,
           hour(local_time) >= 23 OR hour(local_time) < 6 AS night
    FROM orders
),
fees AS (
    SELECT o.order_pos, s.seller_id, s.first_pos, s.n_items, s.item_positions, s.bulky, s.n_bulky,
           CASE WHEN s.w_nulls > 0 THEN NULL ELSE s.w_sum END AS weight_grams,
           CASE WHEN s.w_nulls > 0 THEN NULL ELSE (greatest(s.w_sum - 1000, 0) + 499) // 500 * 5000 END AS weight_fee,
           o.free,
           CASE WHEN o.free IS NULL THEN NULL
                WHEN o.free THEN 0
                WHEN s.bulky THEN 150000
                WHEN s.w_nulls > 0 OR o.local_time IS NULL THEN NULL
                ELSE CAST(o.base + (greatest(s.w_sum - 1000, 0) + 499) // 500 * 5000 AS DECIMAL(20, 2))
                     * (CASE WHEN o.night THEN 1.1 ELSE 1.0 END) + o.pay
           END::DECIMAL(20, 2) AS raw_fee
    FROM judged o JOIN ship s USING (order_pos)
),
fees_rounded AS (
    SELECT *, CASE WHEN raw_fee - floor(raw_fee) = 0.5 AND CAST(floor(raw_fee) AS BIGINT) % 2 = 0 THEN floor(raw_fee)
                   WHEN raw_fee - floor(raw_fee) = 0.5 THEN floor(raw_fee) + 1
                   ELSE round(raw_fee) END::BIGINT AS shipping_fee
    FROM fees
),
totals AS (
    SELECT order_pos, count(*) AS n_ship, count(*) FILTER (WHERE raw_fee IS NULL) AS n_bad, sum(raw_fee) AS raw_total,
           list({'seller_id': seller_id, 'shipping_fee': shipping_fee} ORDER BY first_pos) AS shipments
    FROM fees_rounded GROUP BY order_pos
),
priced AS (
    SELECT o.*, t.shipments, t.raw_total, t.n_ship,
           CASE WHEN o.has_items AND t.n_bad = 0 THEN 'ok' ELSE 'error' END AS status,
           CASE WHEN t.raw_total - floor(t.raw_total) = 0.5 AND CAST(floor(t.raw_total) AS BIGINT) % 2 = 0 THEN floor(t.raw_total)
                WHEN t.raw_total - floor(t.raw_total) = 0.5 THEN floor(t.raw_total) + 1
                ELSE round(t.raw_total) END::BIGINT AS rounded_total
    FROM judged o LEFT JOIN totals t USING (order_pos)
)
"""

PRICING_STEPS = "WITH " + pricing_steps("shop_orders")

# Published result per order: status, shipment fees and capped total.
PRICE_ORDERS = PRICING_STEPS + """
SELECT order_pos, order_id, status,
       CASE WHEN status = 'ok' THEN CAST(n_ship AS INT) END AS n_shipments,
       CASE WHEN status = 'ok' THEN shipments END AS shipments,
       CASE WHEN status = 'ok' THEN least(rounded_total, 200000) END AS total_shipping_fee
FROM priced
"""

# One row per line item.
ORDER_LINES = """
SELECT order_pos, CAST(generate_subscripts(items, 1) - 1 AS INT) AS item_pos, order_id, created_at, city_tier,
       membership, payment_method, unnest(items, recursive := true)
FROM shop_orders
"""

# One row per (order, seller) shipment.
SHIPMENT_SPLIT = PRICING_STEPS + """
SELECT order_pos, CAST(first_pos AS INT) AS first_pos,
       CAST(row_number() OVER (PARTITION BY order_pos ORDER BY first_pos) AS INT) AS shipment_no,
       seller_id, CAST(n_items AS INT) AS n_items, list_transform(item_positions, lambda x: CAST(x AS INT)) AS item_positions
FROM ship
"""

# Total weight of each shipment.
SHIPMENT_WEIGHT = PRICING_STEPS + """
SELECT order_pos, CAST(first_pos AS INT) AS first_pos, seller_id,
       CASE WHEN w_nulls > 0 THEN NULL ELSE w_sum END::BIGINT AS weight_grams
FROM ship
"""

# Bulky flag and bulky item count of each shipment.
SHIPMENT_BULKY = PRICING_STEPS + """
SELECT order_pos, CAST(first_pos AS INT) AS first_pos, seller_id, bulky, CAST(n_bulky AS INT) AS n_bulky_items
FROM ship
"""

# Base fee of each order by city tier.
BASE_FEE = """
SELECT order_pos, city_tier,
       CAST(CASE city_tier WHEN 'tehran' THEN 25000 WHEN 'provincial_capital' THEN 35000 ELSE 50000 END AS BIGINT) AS base_fee
FROM shop_orders
"""

# Payment surcharge of each order.
PAYMENT_FEE = """
SELECT order_pos, payment_method, CAST(CASE WHEN payment_method = 'online' THEN 0 ELSE 10000 END AS BIGINT) AS payment_fee
FROM shop_orders
"""

# Weight surcharge of each shipment.
WEIGHT_FEE = PRICING_STEPS + """
SELECT order_pos, CAST(first_pos AS INT) AS first_pos, weight_grams::BIGINT AS weight_grams, weight_fee::BIGINT AS weight_fee
FROM fees
"""

# created_at as business wall time.
BUSINESS_TIME = PRICING_STEPS + """
SELECT order_pos, created_at, local_time IS NOT NULL AS parsed, local_time
FROM orders
"""

# Local hour and night flag.
NIGHT_ORDERS = PRICING_STEPS + """
SELECT order_pos, CAST(hour(local_time) AS INT) AS local_hour, night
FROM judged
"""

# Fee of each shipment before the cap.
SHIPMENT_FEE = PRICING_STEPS + """
SELECT order_pos, CAST(first_pos AS INT) AS first_pos, seller_id, raw_fee, shipping_fee
FROM fees_rounded
"""

# Capped total of every priceable order.
ORDER_TOTAL_CAP = PRICING_STEPS + """
SELECT order_pos, CAST(n_ship AS INT) AS n_shipments, raw_total::DECIMAL(20, 2) AS raw_total,
       least(rounded_total, 200000) AS total_shipping_fee, rounded_total > 200000 AS capped
FROM priced WHERE status = 'ok'
"""

# Free-shipping decision of every order with items.
FREE_SHIPPING = PRICING_STEPS + """
SELECT order_pos, net_amount::BIGINT AS net_amount, is_plus, free
FROM judged WHERE has_items
"""

# Net amount of every order with items.
ORDER_NET_AMOUNT = PRICING_STEPS + """
SELECT order_pos, CAST(n_items AS INT) AS n_items, net_amount::BIGINT AS net_amount
FROM orders WHERE has_items
"""

# Totals over all priced orders.
SHIPPING_SUMMARY = PRICING_STEPS + """
SELECT count(*) FILTER (WHERE status = 'ok') AS orders,
       count(*) FILTER (WHERE status = 'ok' AND least(rounded_total, 200000) = 0) AS free_orders,
       coalesce(sum(least(rounded_total, 200000)) FILTER (WHERE status = 'ok'), 0)::BIGINT AS total_fees,
       count(*) FILTER (WHERE status = 'error') AS error_orders
FROM priced
"""

# Order ids found on several orders.
DUPLICATE_ORDER_IDS = """
SELECT order_id, count(*) AS n_orders, list(order_pos ORDER BY order_pos) AS order_positions
FROM shop_orders WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) >= 2
"""

# Shipments and fees per seller over priceable orders.
SELLER_SHIPPING_FEES = PRICING_STEPS + """
SELECT f.seller_id, count(*) AS shipments, count(*) FILTER (WHERE f.shipping_fee > 0) AS charged_shipments,
       count(*) FILTER (WHERE NOT f.free AND f.bulky) AS bulky_shipments, sum(f.shipping_fee)::BIGINT AS fees
FROM fees_rounded f JOIN priced p USING (order_pos)
WHERE p.status = 'ok'
GROUP BY f.seller_id
"""

# Per business date over priceable orders.
DAILY_SHIPPING_REPORT = PRICING_STEPS + """
SELECT CAST(local_time AS DATE) AS business_date, count(*) AS orders,
       count(*) FILTER (WHERE least(rounded_total, 200000) = 0) AS free_orders,
       count(*) FILTER (WHERE night) AS night_orders,
       sum(least(rounded_total, 200000))::BIGINT AS total_fees
FROM priced WHERE status = 'ok'
GROUP BY 1
"""

# Shipping lines of each priced order, then the discount that the order cap grants.
ORDER_INVOICES = PRICING_STEPS + """,
sums AS (
    SELECT order_pos, sum(shipping_fee) AS fees, count(*) AS n FROM fees_rounded GROUP BY order_pos
)
SELECT f.order_pos, CAST(row_number() OVER (PARTITION BY f.order_pos ORDER BY first_pos) - 1 AS INT) AS line_no, p.order_id,
       'shipping' AS kind, f.seller_id, f.shipping_fee AS amount
FROM fees_rounded f JOIN priced p USING (order_pos) WHERE p.status = 'ok'
UNION ALL
SELECT order_pos, CAST(n AS INT), order_id, 'cap_discount', NULL, CAST(least(rounded_total, 200000) - fees AS BIGINT)
FROM priced JOIN sums USING (order_pos) WHERE status = 'ok' AND fees > least(rounded_total, 200000)
"""

# Weight of ordinary items in charged shipments that also hold a bulky item.
BULKY_ABSORPTION = PRICING_STEPS + """,
absorbed AS (
    SELECT l.order_pos, l.it.seller_id AS seller_id, count(*) FILTER (WHERE l.it.is_bulky) AS n_bulky, count(*) AS n,
           coalesce(sum(l.it.weight_grams * l.it.quantity) FILTER (WHERE NOT coalesce(l.it.is_bulky, false)), 0) AS grams
    FROM lines l JOIN priced p USING (order_pos) WHERE p.status = 'ok' AND NOT p.free GROUP BY ALL
)
SELECT seller_id, count(*) AS mixed_shipments, CAST(sum(grams) AS BIGINT) AS absorbed_grams,
       CAST(max(grams) AS BIGINT) AS heaviest_grams,
       CAST(sum((greatest(grams - 1000, 0) + 499) // 500 * 5000) AS BIGINT) AS waived_fees
FROM absorbed WHERE n_bulky > 0 AND n_bulky < n GROUP BY seller_id
"""

STATEMENTS = {
    "order_invoices": ORDER_INVOICES,
    "bulky_absorption": BULKY_ABSORPTION,
    "price_orders": PRICE_ORDERS,
    "order_lines": ORDER_LINES,
    "shipment_split": SHIPMENT_SPLIT,
    "shipment_weight": SHIPMENT_WEIGHT,
    "shipment_bulky": SHIPMENT_BULKY,
    "base_fee": BASE_FEE,
    "payment_fee": PAYMENT_FEE,
    "weight_fee": WEIGHT_FEE,
    "business_time": BUSINESS_TIME,
    "night_orders": NIGHT_ORDERS,
    "shipment_fee": SHIPMENT_FEE,
    "order_total_cap": ORDER_TOTAL_CAP,
    "free_shipping": FREE_SHIPPING,
    "order_net_amount": ORDER_NET_AMOUNT,
    "shipping_summary": SHIPPING_SUMMARY,
    "duplicate_order_ids": DUPLICATE_ORDER_IDS,
    "seller_shipping_fees": SELLER_SHIPPING_FEES,
    "daily_shipping_report": DAILY_SHIPPING_REPORT,
}
