SELECT transaction_id, voucher_code, count(*) AS sale_rows, sum(weight) AS weight,
       sum(share * ifnull(sales_after_discount, 0)) AS allocated_net_sales
FROM (SELECT *, weight / nullif(round(sum(weight) OVER (PARTITION BY transaction_id), 9), 0) AS share
      FROM weighted_sales WHERE transaction_id IS NOT NULL)
GROUP BY transaction_id, voucher_code
