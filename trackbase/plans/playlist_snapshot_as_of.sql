SELECT pid, name, modified_at, dataset, CAST(coalesce(len(tracks), 0) AS INTEGER) AS n_entries
FROM playlist_records WHERE pid IS NOT NULL AND landed_at <= TIMESTAMPTZ '2026-08-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC NULLS LAST, landed_at DESC, slice_path, coalesce(len(tracks), 0) DESC, name NULLS LAST, num_followers DESC NULLS LAST) = 1
