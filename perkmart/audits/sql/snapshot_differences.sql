WITH sequenced AS (
    SELECT *, lag(file_id) OVER earlier AS previous_id, lag(drop_date) OVER earlier AS previous_date
    FROM loadable WINDOW earlier AS (PARTITION BY file_name ORDER BY drop_date)
),
copies AS (SELECT file_id, cell, count(*) AS n FROM records GROUP BY ALL),
sized AS (
    SELECT *, (SELECT count(*) FROM records r WHERE r.file_id = f.file_id) AS now,
           (SELECT count(*) FROM records r WHERE r.file_id = f.previous_id) AS before,
           (SELECT ifnull(sum(least(a.n, b.n)), 0) FROM copies a JOIN copies b USING (cell)
            WHERE a.file_id = f.file_id AND b.file_id = f.previous_id)::BIGINT AS kept
    FROM sequenced f
)
SELECT drop_date, table_name, previous_date, now - kept AS rows_added, before - kept AS rows_removed,
       kept AS rows_kept
FROM sized
