SELECT * FROM (SELECT CAST(r.pid AS INTEGER) AS playlist_id, r.name AS playlist_name,
       u.t.track_uri AS track_id, u.t.track_name AS track_name,
       u.t.artist_uri AS artist_id, u.t.artist_name AS artist_name, r.dataset
FROM playlist_records r, unnest(r.tracks) AS u(t)) f WHERE dataset = 'first-10'
