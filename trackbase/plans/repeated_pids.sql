SELECT pid, count(*) AS n_records, count(DISTINCT modified_at) AS n_versions,
       count(DISTINCT dataset) AS n_datasets, count(DISTINCT name) AS n_names
FROM playlist_records WHERE pid IS NOT NULL GROUP BY pid HAVING count(*) >= 2
