-- nine checks on the star tables
SELECT * FROM (VALUES
  ('fact_rows', (SELECT count(*) FROM purchase_facts)),
  ('fact_repeated_line_id', (SELECT coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM purchase_facts GROUP BY line_id HAVING count(*) > 1))),
  ('fact_unknown_item', (SELECT count(*) FROM purchase_facts WHERE item_id NOT IN (SELECT item_id FROM products))),
  ('fact_unknown_customer', (SELECT count(*) FROM purchase_facts WHERE customer_id NOT IN (SELECT customer_id FROM shoppers))),
  ('fact_unknown_segment', (SELECT count(*) FROM purchase_facts WHERE segment_id NOT IN (SELECT segment_id FROM shopper_groups))),
  ('fact_null_cells', (SELECT count(*) FILTER (WHERE line_id IS NULL) + count(*) FILTER (WHERE invoice IS NULL)
      + count(*) FILTER (WHERE item_id IS NULL) + count(*) FILTER (WHERE customer_id IS NULL)
      + count(*) FILTER (WHERE segment_id IS NULL) + count(*) FILTER (WHERE purchase_date IS NULL)
      + count(*) FILTER (WHERE quantity IS NULL) + count(*) FILTER (WHERE unit_price IS NULL)
      + count(*) FILTER (WHERE line_total IS NULL) FROM purchase_facts)),
  ('fact_repeated_content', (SELECT coalesce(sum(k - 1), 0) FROM (SELECT count(*) AS k FROM purchase_facts
      GROUP BY invoice, item_id, customer_id, segment_id, purchase_date, quantity, unit_price, line_total HAVING count(*) > 1))),
  ('product_null_name', (SELECT count(*) FROM products WHERE item_name IS NULL)),
  ('shopper_null_name', (SELECT count(*) FROM shoppers WHERE customer_name IS NULL))
) AS t(check_name, value)
