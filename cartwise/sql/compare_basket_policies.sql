-- line baskets against net baskets per segment
WITH coded AS (
  SELECT g.segment_code, f.customer_id, p.item_code, f.quantity
  FROM purchase_facts f
  JOIN shopper_groups g ON g.segment_id = f.segment_id
  JOIN products p ON p.item_id = f.item_id
),
pairs AS (SELECT segment_code, customer_id, item_code, sum(quantity) AS net, max(quantity) AS most FROM coded GROUP BY ALL),
cust AS (
  SELECT segment_code, customer_id, bool_or(most >= 1) AS has_line, bool_or(net >= 1) AS has_net,
    count(*) FILTER (WHERE most >= 1 AND net < 1) AS only_line
  FROM pairs GROUP BY ALL
)
SELECT segment_code, count(*) FILTER (WHERE has_line) AS line_baskets, count(*) AS net_baskets,
  count(*) FILTER (WHERE NOT has_net) AS empty_net, sum(only_line)::BIGINT AS only_line,
  count(*) FILTER (WHERE NOT has_line) AS only_returns
FROM cust GROUP BY segment_code
