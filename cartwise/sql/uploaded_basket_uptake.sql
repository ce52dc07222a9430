-- suggestions for uploaded baskets that their customers bought within 30 days
WITH RECURSIVE
-- include shared/bought.sql
, lb AS (SELECT DISTINCT segment_code, customer_id, item FROM bought WHERE day < DATE '2024-10-01'),
share AS (SELECT 1 AS num, 5 AS den),
-- include shared/rules.sql
, up AS (
  SELECT DISTINCT ON (upload_id) upload_id, u.segment_code, uploaded_at::DATE AS day, c.customer_id,
    list_distinct(list_transform(list_filter(coalesce(items, []::VARCHAR[]), lambda x: x IS NOT NULL), lambda x: upper(trim(x)))) AS items
  FROM basket_uploads u JOIN upload_customers c USING (upload_id)
  WHERE uploaded_at::DATE BETWEEN DATE '2024-10-01' AND DATE '2024-11-20'
),
suggested AS (
  SELECT DISTINCT up.segment_code, upload_id, up.customer_id, up.day, c.y AS item
  FROM up JOIN conf c ON c.segment_code = up.segment_code AND list_has_all(up.items, c.antecedent) AND NOT list_contains(up.items, c.y)
),
hit AS (
  SELECT s.*, EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = s.customer_id AND b.item = s.item AND b.day BETWEEN s.day + 1 AND s.day + 30) AS hit
  FROM suggested s
)
SELECT segment_code, count(DISTINCT upload_id) AS uploads, count(*) AS suggested, count(*) FILTER (hit) AS bought, count(*) FILTER (hit) / count(*) AS hit_rate
FROM hit GROUP BY segment_code
