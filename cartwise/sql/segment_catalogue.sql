-- segments present in the purchases with slug and model name
SELECT segment_code, region_name AS segment_name,
  lower(regexp_replace(replace(region_name, ', City of', ''), '[ -]', '_', 'g')) AS slug,
  'model_' || lower(regexp_replace(replace(region_name, ', City of', ''), '[ -]', '_', 'g')) AS model_name
FROM shopper_groups WHERE segment_id IN (SELECT segment_id FROM purchase_facts)
