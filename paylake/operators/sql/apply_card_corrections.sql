WITH cards AS (SELECT DISTINCT ON (id) * FROM credit_cards),
latest AS (
    SELECT card_id,
           arg_max(iban, (changed_at, change_id)) FILTER (WHERE iban IS NOT NULL) AS new_iban,
           arg_max(pin, (changed_at, change_id)) FILTER (WHERE pin IS NOT NULL) AS new_pin
    FROM card_changes GROUP BY card_id
)
SELECT cards.id, cards.user_id, COALESCE(latest.new_iban, cards.iban) AS iban, cards.pan,
       COALESCE(latest.new_pin, cards.pin) AS pin, cards.cvv, cards.track1, cards.track2,
       cards.expiring_date, cards.card_type, cards.card_renewal_flag
FROM cards LEFT JOIN latest ON cards.id = latest.card_id
