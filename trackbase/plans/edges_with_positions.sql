SELECT l.pid, u.t.track_uri AS track_id, CAST(min(u.idx) - 1 AS INTEGER) AS first_idx,
       CAST(count(*) AS INTEGER) AS n_occurrences
FROM (SELECT * FROM playlist_records WHERE pid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pid
                           ORDER BY modified_at DESC NULLS LAST, landed_at DESC, slice_path, coalesce(len(tracks), 0) DESC, name NULLS LAST, num_followers DESC NULLS LAST) = 1) l, unnest(l.tracks) WITH ORDINALITY AS u(t, idx)
WHERE u.t.track_uri IS NOT NULL GROUP BY 1, 2
