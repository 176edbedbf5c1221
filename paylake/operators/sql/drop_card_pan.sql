SELECT id, user_id, iban, pin, cvv, track1, track2, expiring_date, card_type, card_renewal_flag FROM credit_cards
