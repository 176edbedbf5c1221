SELECT id FROM transactions
