-- Names that differ from a more frequent product key only in accents or spaces.
WITH n AS (
  SELECT lower(trim(name)) AS alias, count(*) AS lines FROM order_lines WHERE name IS NOT NULL GROUP BY 1
), k AS (
  SELECT n.alias, n.lines, coalesce(a.canonical, n.alias) AS key FROM n LEFT JOIN product_aliases a ON a.alias = n.alias
), s AS (
  SELECT key, sum(lines) AS lines,
         replace(translate(lower(key), 'áàâãäéèêíìîóòôõöúùûüç', 'aaaaaeeeiiiooooouuuuc'), ' ', '') AS same FROM k GROUP BY 1
), b AS (SELECT same, first(key ORDER BY lines DESC, key) AS canonical FROM s GROUP BY 1)
SELECT k.alias, b.canonical, k.lines FROM k JOIN s ON s.key = k.key JOIN b ON b.same = s.same WHERE k.key <> b.canonical
