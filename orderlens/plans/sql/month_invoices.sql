-- Invoices issued in the month of the report instant with the month total.
SELECT invoice_id, supplier, number, issued_on, amount, due_on, sum(amount) OVER ()::DECIMAL(12,2) AS month_total
FROM invoices WHERE issued_on BETWEEN DATE '2024-08-01' AND DATE '2024-08-31'
