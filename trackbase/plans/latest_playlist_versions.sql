SELECT pid, dataset, slice_path, modified_at, name,
       CAST(coalesce(len(tracks), 0) AS INTEGER) AS n_entries, n_versions
FROM (SELECT *, count(*) OVER (PARTITION BY pid) AS n_versions FROM playlist_records WHERE pid IS NOT NULL) x
QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC NULLS LAST, landed_at DESC, slice_path, coalesce(len(tracks), 0) DESC, name NULLS LAST, num_followers DESC NULLS LAST) = 1
