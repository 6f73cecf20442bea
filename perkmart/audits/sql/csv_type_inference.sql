SELECT file_id, position::INT AS position, column_name, count(line_id) AS records,
       count(line_id) - count(text) AS missing_cells,
       CASE WHEN count(line_id) = 0 THEN 'string'
            WHEN count(as_integer) = count(line_id) THEN 'bigint'
            WHEN count(*) FILTER (is_number) = count(text) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM (SELECT file_id, generate_subscripts(names, 1) AS position, unnest(names) AS column_name FROM headers)
LEFT JOIN record_cells USING (file_id, position)
GROUP BY file_id, position, column_name
