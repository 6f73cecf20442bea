SELECT file_id, f.drop_date, f.file_name, count(*) FILTER (kind = 'record') AS records,
       count(*) FILTER (kind = 'broken') AS broken_lines, count(*) FILTER (kind = 'empty') AS empty_lines,
       max(line_id) AS last_line_id, file_id IN (SELECT file_id FROM loadable) AS loadable
FROM inbox_files f LEFT JOIN classed_lines USING (file_id)
GROUP BY file_id, f.drop_date, f.file_name
