WITH v AS (
  SELECT pid, modified_at,
         coalesce(list_distinct(list_filter(tracks, lambda e: e.track_uri IS NOT NULL).apply(lambda e: e.track_uri)), []) AS s
  FROM playlist_records WHERE pid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pid, modified_at ORDER BY landed_at DESC, slice_path, coalesce(len(tracks), 0) DESC, name NULLS LAST, num_followers DESC NULLS LAST) = 1),
p AS (SELECT pid, lag(modified_at) OVER w AS from_modified_at, modified_at AS to_modified_at,
             lag(s) OVER w AS before, s AS after, row_number() OVER w AS n
      FROM v WINDOW w AS (PARTITION BY pid ORDER BY modified_at NULLS FIRST))
SELECT pid, from_modified_at, to_modified_at, unnest(list_filter(after, lambda x: NOT list_contains(before, x))) AS track_id,
       'added' AS change FROM p WHERE n > 1
UNION ALL
SELECT pid, from_modified_at, to_modified_at, unnest(list_filter(before, lambda x: NOT list_contains(after, x))),
       'removed' FROM p WHERE n > 1
