-- Invoice count and spend per supplier text in the month.
SELECT supplier, count(*) AS invoices, sum(amount)::DECIMAL(12,2) AS spend
FROM invoices WHERE issued_on BETWEEN DATE '2024-08-01' AND DATE '2024-08-31' GROUP BY 1
