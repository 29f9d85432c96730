SELECT archive, member_name,
       'raw/dataset=' || regexp_extract(archive, '([^/]+?)(\.zip)?$', 1) || '/' || regexp_replace(member_name, '^data/', '') AS path,
       octet_length(content) AS size_bytes
FROM archive_members WHERE NOT is_dir AND starts_with(member_name, 'data/') AND starts_with(list_reduce(list_prepend('', string_split(member_name, '/')), lambda acc, x: CASE WHEN acc = '!' THEN '!' WHEN x = '..' THEN CASE WHEN acc = '' THEN '!' WHEN NOT contains(acc, '/') THEN '' ELSE regexp_replace(acc, '/[^/]*$', '') END WHEN x = '.' OR x = '' THEN acc WHEN acc = '' THEN x ELSE acc || '/' || x END), 'data/')
QUALIFY row_number() OVER (PARTITION BY archive, member_name ORDER BY ordinal DESC) = 1
