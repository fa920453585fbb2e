-- Missing order units filled from the store's unit.
SELECT o.store_id, o.order_id, coalesce(o.unit, s.unit) AS unit FROM order_book o LEFT JOIN stores s USING (store_id)
