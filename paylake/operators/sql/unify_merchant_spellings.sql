WITH @CO@,
texts AS (
    SELECT 'company_name' AS column_name, company_name AS spelling FROM co
    UNION ALL SELECT 'country', country FROM co
    UNION ALL SELECT 'merchant_category', merchant_category FROM co
),
counted AS (
    SELECT column_name, spelling, trim(spelling, ' ') AS trimmed, count(*) AS merchants
    FROM texts WHERE trim(spelling, ' ') <> '' GROUP BY ALL
),
ranked AS (
    SELECT column_name, trimmed, lower(strip_accents(trimmed)) AS loose, sum(merchants) AS n
    FROM counted GROUP BY ALL
),
preferred AS (
    SELECT column_name, loose, trimmed AS preferred FROM ranked
    QUALIFY row_number() OVER (PARTITION BY column_name, loose ORDER BY n DESC, trimmed) = 1
)
SELECT c.column_name, c.spelling, p.preferred, c.merchants
FROM counted c JOIN preferred p
  ON c.column_name = p.column_name AND lower(strip_accents(c.trimmed)) = p.loose
WHERE c.spelling <> p.preferred
