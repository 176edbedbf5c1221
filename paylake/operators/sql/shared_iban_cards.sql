SELECT iban, CAST(count(*) AS BIGINT) AS card_count, list_sort(list(id)) AS card_ids
FROM (SELECT DISTINCT iban, id FROM credit_cards WHERE iban IS NOT NULL)
GROUP BY iban HAVING count(*) >= 2
