SELECT s.drop_date, s.file_name, s.table_name,
       CASE WHEN s.data_date = s.drop_date THEN 'loaded'
            WHEN h.file_id IS NULL THEN 'missing' ELSE 'failed' END AS status,
       (SELECT count(*) FROM records r WHERE r.file_id = s.file_id) AS table_rows,
       (SELECT ifnull(sum(cardinality(cell)::BIGINT - list_count(map_values(cell))), 0)
        FROM records r WHERE r.file_id = s.file_id)::BIGINT AS null_cells,
       s.data_date,
       CASE WHEN status <> 'failed' THEN NULL
            WHEN h.names IS NULL THEN 'the header is missing or misquoted'
            WHEN NOT list_has_all(h.names, h.wanted) THEN 'the header lacks ' || array_to_string(
                list_filter(h.wanted, lambda name: NOT list_contains(h.names, name)), ', ')
            ELSE (SELECT format('{} of {} lines are broken', count(*) FILTER (kind = 'broken'), count(*))
                  FROM classed_lines l WHERE l.file_id = h.file_id AND kind <> 'empty')
       END AS error
FROM standing s LEFT JOIN headers h USING (drop_date, file_name)
