SELECT user_id, iban, pan, pin, cvv, track1, track2, expiring_date, card_type, card_renewal_flag, id AS card_id FROM credit_cards
