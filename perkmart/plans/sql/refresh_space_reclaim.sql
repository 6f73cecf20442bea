SELECT drop_date, dataset, live_rows,
       if(replaced, lag(live_rows, 1, 0) OVER (PARTITION BY dataset ORDER BY drop_date), 0) AS freed_rows,
       live_rows AS stored_rows
FROM (
    SELECT s.drop_date, s.table_name AS dataset, s.data_date = s.drop_date AS replaced,
           count(r.line_id) AS live_rows
    FROM standing s LEFT JOIN records r USING (file_id) GROUP BY ALL
    UNION ALL
    SELECT drop_date, 'report', exported,
           ifnull(arg_max(fact_rows, drop_date) FILTER (exported) OVER (ORDER BY drop_date), 0)
    FROM daily_checks
)
