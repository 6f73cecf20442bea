SELECT drop_date, (SELECT count(*) FROM loadable l WHERE l.drop_date = c.drop_date) AS tables_loaded,
       c.* EXCLUDE (drop_date),
       last(if(exported, drop_date, NULL) IGNORE NULLS) OVER (ORDER BY drop_date) AS report_date,
       last(if(exported, fact_rows, NULL) IGNORE NULLS) OVER (ORDER BY drop_date) AS report_rows
FROM daily_checks c
