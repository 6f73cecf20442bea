SELECT line_id, drop_date, file_name, line, if(cells IS NULL, 'bad_quoting', 'too_many_cells') AS reason,
       len(names)::INT AS expected_cells, len(cells)::INT AS found_cells
FROM classed_lines WHERE kind = 'broken' AND names IS NOT NULL
