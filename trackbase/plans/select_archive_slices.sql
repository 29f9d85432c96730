SELECT archive, ordinal, member_name, rank FROM (
  SELECT archive, ordinal, member_name,
         CAST(row_number() OVER (PARTITION BY archive ORDER BY ordinal) - 1 AS INTEGER) AS rank
  FROM archive_members WHERE NOT is_dir AND starts_with(member_name, 'data/') AND starts_with(list_reduce(list_prepend('', string_split(member_name, '/')), lambda acc, x: CASE WHEN acc = '!' THEN '!' WHEN x = '..' THEN CASE WHEN acc = '' THEN '!' WHEN NOT contains(acc, '/') THEN '' ELSE regexp_replace(acc, '/[^/]*$', '') END WHEN x = '.' OR x = '' THEN acc WHEN acc = '' THEN x ELSE acc || '/' || x END), 'data/')) x WHERE rank < 3
