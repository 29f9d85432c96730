WITH b AS (SELECT path, dataset, size_bytes, body, CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS j FROM slice_files),
v AS (SELECT *, CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' AND coalesce(json_type(j, '$.playlists') = 'ARRAY', false) ELSE false END AS ok FROM b)
SELECT path, dataset, ok AS is_valid,
       CASE WHEN ok THEN CAST(json_array_length(j, '$.playlists') AS INTEGER) END AS n_playlists,
       size_bytes = strlen(body) AS declared_size_ok
FROM v
