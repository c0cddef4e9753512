SELECT split, attack_type, attack_category, count(*) AS rows FROM (SELECT c.conn_id, c.split, c.attack_type, coalesce(t.category, 'unknown') AS attack_category
FROM connections c LEFT JOIN (SELECT attack, min(category) AS category FROM (
  SELECT p[1] AS attack, p[2] AS category FROM (
    SELECT regexp_split_to_array(t, '\s+') AS p FROM (
      SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM attack_taxonomy) WHERE t <> '')
  ) WHERE category IS NOT NULL AND attack <> 'normal' GROUP BY attack
UNION ALL SELECT 'normal', 'benign') t ON c.attack_type = t.attack) l GROUP BY 1, 2, 3
