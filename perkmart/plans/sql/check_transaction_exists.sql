SELECT offending_value AS used_transaction_id, fact_rows AS n_records
FROM check_failures WHERE check_name = 'transaction_exists'
