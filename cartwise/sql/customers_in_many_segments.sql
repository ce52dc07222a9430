-- customers whose lines fall in two or more segments
SELECT f.customer_id, list_sort(list(DISTINCT g.segment_code) FILTER (WHERE g.segment_code IS NOT NULL)) AS segments,
  count(*) AS lines
FROM purchase_facts f LEFT JOIN shopper_groups g ON g.segment_id = f.segment_id
GROUP BY f.customer_id HAVING count(DISTINCT g.segment_code) >= 2
