WITH @TX@,
rows_ AS (SELECT card_id, ts, approved, is_declined FROM tx WHERE card_id IS NOT NULL AND ts IS NOT NULL),
last_ok AS (SELECT card_id, max(ts) FILTER (WHERE approved) AS last_approved FROM rows_ GROUP BY card_id)
SELECT r.card_id, l.last_approved, min(r.ts) FILTER (WHERE r.is_declined) AS blocked_since,
       CAST(count(*) FILTER (WHERE r.is_declined) AS BIGINT) AS declined_after
FROM rows_ r JOIN last_ok l ON r.card_id = l.card_id
WHERE l.last_approved IS NULL OR r.ts > l.last_approved
GROUP BY r.card_id, l.last_approved
HAVING count(*) FILTER (WHERE r.is_declined) >= 3
