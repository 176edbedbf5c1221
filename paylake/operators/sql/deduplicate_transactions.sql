WITH numbered AS (SELECT *, row_number() OVER () AS pos FROM transactions),
start AS (
    SELECT id, card_id, business_id, timestamp, amount, declined, product_ids, user_id, lat, longitude, discount_amount, tax_amount, shipping_amount, channel, campaign_id, device_type, is_international, decline_reason, distance_km FROM numbered
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos DESC) = 1
)
SELECT * FROM start
