WITH e AS (SELECT r.dataset, u.t.track_uri AS tu, u.t.artist_uri AS au
           FROM playlist_records r, unnest(r.tracks) AS u(t))
SELECT d.dataset, n_files, n_records, n_playlists, n_entries, coalesce(n_tracks, 0) AS n_tracks,
       coalesce(n_artists, 0) AS n_artists, first_landed_at, last_landed_at
FROM (SELECT dataset, count(DISTINCT slice_path) AS n_files, count(*) AS n_records,
             count(DISTINCT pid) AS n_playlists, sum(coalesce(len(tracks), 0)) AS n_entries,
             min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
      FROM playlist_records GROUP BY dataset) d
LEFT JOIN (SELECT dataset, count(DISTINCT tu) AS n_tracks, count(DISTINCT au) AS n_artists
           FROM e GROUP BY dataset) x ON d.dataset = x.dataset
