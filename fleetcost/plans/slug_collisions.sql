-- Public ids shared by two or more distinct subsystem names.
WITH names AS (
  SELECT subsystem FROM keyword_rules WHERE subsystem IS NOT NULL
  UNION SELECT subsystem FROM subsystem_lookup WHERE subsystem IS NOT NULL
  UNION SELECT subsystem FROM cost_series WHERE subsystem IS NOT NULL
), s AS (
  SELECT subsystem, regexp_replace(replace(replace(replace(subsystem, ' ', '_'), '/', '_'), '&', 'and'), '[^\p{L}\p{N}_]', '', 'g') AS slug FROM names
)
SELECT slug, list_sort(list(subsystem)) AS names, list_sort(list(subsystem))[-1] AS chosen
FROM s GROUP BY slug HAVING count(*) >= 2
