SELECT drop_date, cell['transaction_id'] AS transaction_id, cell['customer_id']::BIGINT AS customer_id,
       cell['transaction_date'] AS transaction_date, cell['store_code'] AS store_code,
       cell['ref_no']::BIGINT AS ref_no, cell['sales_after_discount']::DOUBLE AS sales_after_discount,
       cell['qty']::BIGINT AS qty, cell['voucher_code'] AS voucher_code,
       cell['voucher_discount']::DOUBLE AS voucher_discount
FROM records WHERE table_name = 'voucher_sales'
