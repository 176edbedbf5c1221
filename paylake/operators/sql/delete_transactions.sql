SELECT id, card_id, business_id, timestamp, amount, declined, product_ids, user_id, lat, longitude, discount_amount, tax_amount, shipping_amount, channel, campaign_id, device_type, is_international, decline_reason, distance_km FROM transactions
WHERE id NOT IN (SELECT id FROM transaction_updates WHERE op = 'delete')
