WITH RECURSIVE edges AS (
    SELECT 'c|' || id AS a, 'u|' || user_id AS b FROM credit_cards WHERE user_id IS NOT NULL
    UNION SELECT 'c|' || id, 'i|' || iban FROM credit_cards WHERE iban IS NOT NULL
    UNION SELECT 'c|' || card_id, 'u|' || user_id FROM transactions
    WHERE card_id IS NOT NULL AND user_id IS NOT NULL
),
undirected AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
cards AS (SELECT DISTINCT id FROM credit_cards),
reach(node, other) AS (
    SELECT 'c|' || id, 'c|' || id FROM cards
    UNION
    SELECT reach.node, undirected.b FROM reach JOIN undirected ON reach.other = undirected.a
),
card_reach AS (
    SELECT substr(node, 3) AS card_id, substr(other, 3) AS other_card
    FROM reach WHERE other LIKE 'c|%' AND substr(other, 3) IN (SELECT id FROM cards)
)
SELECT card_id, min(other_card) AS group_id, CAST(count(DISTINCT other_card) AS BIGINT) AS group_cards
FROM card_reach GROUP BY card_id
