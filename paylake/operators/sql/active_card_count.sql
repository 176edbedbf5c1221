WITH @TX@,
ranked AS (
    SELECT card_id, is_declined,
           row_number() OVER (PARTITION BY card_id
                              ORDER BY ts DESC NULLS LAST, id DESC, declined DESC NULLS LAST) AS rn
    FROM tx
),
status AS (
    SELECT card_id,
           CASE WHEN count(*) = 3 AND count(*) FILTER (WHERE is_declined) = 3
                THEN 'inactive' ELSE 'active' END AS card_status
    FROM ranked WHERE rn <= 3 GROUP BY card_id
)
SELECT CAST(count(*) FILTER (WHERE card_status = 'active') AS BIGINT) AS active_credit_card FROM status
