WITH numbered AS (SELECT *, row_number() OVER () AS pos FROM transactions),
start AS (
    SELECT id, card_id, business_id, timestamp, amount, declined, product_ids, user_id, lat, longitude, discount_amount, tax_amount, shipping_amount, channel, campaign_id, device_type, is_international, decline_reason, distance_km FROM numbered
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos DESC) = 1
)
,
ch AS (SELECT DISTINCT ON (change_id) * FROM transaction_updates),
per_id AS (
    SELECT id,
           arg_max(struct_pack(id := id, card_id := card_id, business_id := business_id, timestamp := timestamp, amount := amount, declined := declined, product_ids := product_ids, user_id := user_id, lat := lat, longitude := longitude, discount_amount := discount_amount, tax_amount := tax_amount, shipping_amount := shipping_amount, channel := channel, campaign_id := campaign_id, device_type := device_type, is_international := is_international, decline_reason := decline_reason, distance_km := distance_km), (received_at, change_id)) AS last_row,
           arg_max(op, (received_at, change_id)) FILTER (WHERE op IN ('insert', 'delete')) AS last_set_op
    FROM ch GROUP BY id
),
merged AS (
    SELECT CASE WHEN per_id.id IS NULL THEN struct_pack(id := start.id, card_id := start.card_id, business_id := start.business_id, timestamp := start.timestamp, amount := start.amount, declined := start.declined, product_ids := start.product_ids, user_id := start.user_id, lat := start.lat, longitude := start.longitude, discount_amount := start.discount_amount, tax_amount := start.tax_amount, shipping_amount := start.shipping_amount, channel := start.channel, campaign_id := start.campaign_id, device_type := start.device_type, is_international := start.is_international, decline_reason := start.decline_reason, distance_km := start.distance_km)
                WHEN last_set_op = 'delete' THEN NULL
                WHEN last_set_op = 'insert' THEN last_row
                WHEN start.id IS NOT NULL THEN last_row END AS r
    FROM start FULL OUTER JOIN per_id ON start.id = per_id.id
),
after AS (SELECT unnest(r) FROM merged WHERE r IS NOT NULL)
SELECT * FROM after
