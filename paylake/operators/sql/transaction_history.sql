WITH numbered AS (SELECT *, row_number() OVER () AS pos FROM transactions),
start AS (
    SELECT id, card_id, business_id, timestamp, amount, declined, product_ids, user_id, lat, longitude, discount_amount, tax_amount, shipping_amount, channel, campaign_id, device_type, is_international, decline_reason, distance_km FROM numbered
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos DESC) = 1
),
events AS (
    SELECT id, card_id, business_id, timestamp, amount, declined, product_ids, user_id, lat, longitude, discount_amount, tax_amount, shipping_amount, channel, campaign_id, device_type, is_international, decline_reason, distance_km, 'insert' AS op, NULL::TIMESTAMP AS received_at, NULL::BIGINT AS change_id FROM start
    UNION ALL
    SELECT id, card_id, business_id, timestamp, amount, declined, product_ids, user_id, lat, longitude, discount_amount, tax_amount, shipping_amount, channel, campaign_id, device_type, is_international, decline_reason, distance_km, op, received_at, change_id FROM (SELECT DISTINCT ON (change_id) * FROM transaction_updates)
),
seen AS (
    SELECT *, last_value(CASE WHEN op <> 'update' THEN op = 'insert' END IGNORE NULLS) OVER (
        PARTITION BY id ORDER BY received_at NULLS FIRST, change_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS present
    FROM events
),
e AS (
    SELECT *, lead(received_at) OVER (PARTITION BY id ORDER BY received_at NULLS FIRST, change_id) AS valid_to
    FROM seen WHERE op = 'insert' OR present
)
SELECT e.id, e.card_id, e.business_id, e.timestamp, e.amount, e.declined, e.product_ids, e.user_id, e.lat, e.longitude, e.discount_amount, e.tax_amount, e.shipping_amount, e.channel, e.campaign_id, e.device_type, e.is_international, e.decline_reason, e.distance_km,
       CAST(row_number() OVER (PARTITION BY id ORDER BY received_at NULLS FIRST, change_id) AS INT) AS version,
       received_at AS valid_from, valid_to
FROM e WHERE op <> 'delete'
