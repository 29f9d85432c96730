SELECT pid, name, dataset, CAST(idx AS INTEGER) AS idx, e.track_uri, e.track_name,
       e.artist_uri, e.artist_name
FROM (SELECT r.*, u.idx - 1 AS idx, u.t AS e
FROM playlist_records r, unnest(r.tracks) WITH ORDINALITY AS u(t, idx)) x
