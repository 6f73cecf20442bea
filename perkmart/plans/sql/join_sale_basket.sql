SELECT s.transaction_id, voucher_code, gross AS bucket_sales_before_discount, cost AS bucket_product_cogs
FROM sales s LEFT JOIN baskets USING (trimmed_id)
