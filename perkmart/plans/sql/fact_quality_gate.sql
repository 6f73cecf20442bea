SELECT check_name, failures, failures = 0 AS passed, bool_and(failures = 0) OVER () AS export_allowed
FROM (SELECT check_name,
             if(check_name = 'order_id_unique', count(fact_rows), ifnull(sum(fact_rows), 0))::BIGINT AS failures
      FROM (VALUES ('order_id_not_null'), ('order_id_unique'), ('transaction_exists'), ('code_not_null')) names(check_name)
      LEFT JOIN check_failures USING (check_name)
      GROUP BY check_name)
