-- Distinct brands, channels and units of stored orders.
SELECT DISTINCT 'brand' AS dimension, brand AS value FROM order_book WHERE brand IS NOT NULL
UNION ALL SELECT DISTINCT 'channel', channel FROM order_book WHERE channel IS NOT NULL
UNION ALL SELECT DISTINCT 'unit', unit FROM order_book WHERE unit IS NOT NULL
