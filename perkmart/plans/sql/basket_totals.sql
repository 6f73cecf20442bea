SELECT transaction_id, sum(sales_before_discount) AS bucket_sales_before_discount,
       sum(product_cogs) AS bucket_product_cogs, count(*) AS basket_lines,
       count(*) - count(product_cogs) AS lines_without_cost
FROM bucket_sales GROUP BY transaction_id
