WITH @TX@,
numbered AS (SELECT *, row_number() OVER () AS pos FROM tx),
start AS (
    SELECT ts, id, card_id, business_id, timestamp, amount, declined, product_ids, user_id, lat, longitude, discount_amount, tax_amount, shipping_amount, channel, campaign_id, device_type, is_international, decline_reason, distance_km FROM numbered
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos DESC) = 1
),
places AS (
    SELECT id, card_id, ts,
           CASE WHEN regexp_full_match(trim(lat), @DEC@) THEN TRY_CAST(trim(lat) AS DOUBLE) END AS la,
           CASE WHEN regexp_full_match(trim(longitude), @DEC@) THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lo
    FROM start WHERE card_id IS NOT NULL AND ts IS NOT NULL
),
pairs AS (
    SELECT *, lag(id) OVER w AS pid, lag(ts) OVER w AS pts, lag(la) OVER w AS pla, lag(lo) OVER w AS plo
    FROM places WHERE la BETWEEN -90 AND 90 AND lo BETWEEN -180 AND 180
    WINDOW w AS (PARTITION BY card_id ORDER BY ts, id)
),
far AS (
    SELECT *, 2 * 6371 * asin(least(1.0, sqrt(pow(sin(radians(la - pla) / 2), 2)
                  + cos(radians(la)) * cos(radians(pla)) * pow(sin(radians(lo - plo) / 2), 2)))) AS km
    FROM pairs WHERE pid IS NOT NULL
)
SELECT id, card_id, pid AS previous_id, ts AS time, pts AS previous_time, km AS distance_km
FROM far WHERE km > 900 * (epoch(ts) - epoch(pts)) / 3600
