SELECT redeem_order_id, redeem_voucher_code, used_transaction_id, sales_before_discount,
       allocated_sales_before_discount, sales_after_discount, allocated_sales_after_discount,
       bucket_product_cogs, allocated_product_cogs
FROM fact WHERE used_transaction_id IS NOT NULL
