WITH @TX@
SELECT min(ts) AS min_timestamp, max(ts) AS max_timestamp FROM tx
