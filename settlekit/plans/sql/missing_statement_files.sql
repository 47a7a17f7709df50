-- Merchant and day pairs with no landed file over the observed date span.
WITH span AS (SELECT min(statement_date) AS a, max(statement_date) AS b FROM statement_files),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS statement_date FROM span),
merchants AS (SELECT DISTINCT merchant_id FROM statement_files)
SELECT m.merchant_id, d.statement_date FROM merchants m, days d
WHERE NOT EXISTS (SELECT 1 FROM statement_files f
                  WHERE f.merchant_id = m.merchant_id AND f.statement_date = d.statement_date)
