SELECT offending_value::BIGINT AS redeem_order_id, fact_rows AS n_records
FROM check_failures WHERE check_name = 'order_id_unique'
