SELECT slice_path, pid, modified_at, count(*) AS n_copies
FROM playlist_records
GROUP BY slice_path, landed_at, dataset, pid, name, collaborative, modified_at, num_followers, description, tracks
HAVING count(*) >= 2
