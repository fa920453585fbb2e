-- Catalog coverage counts.
SELECT (SELECT count(DISTINCT product) FROM recipes) AS products_with_recipe, (SELECT count(*) FROM recipes) AS recipe_lines,
       (SELECT count(*) FROM product_costs) AS costed_products
