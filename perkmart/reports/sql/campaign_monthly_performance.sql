SELECT voucher_id, strftime(paid_on, '%Y-%m') AS redeem_month, count(*) AS redemptions,
       count(transaction_id) AS used, count(transaction_id) / count(*) AS usage_rate,
       ifnull(sum(point_cost), 0)::BIGINT AS points, ifnull(sum(voucher_discount), 0) AS voucher_discount,
       ifnull(sum(share * gross), 0) AS gross_sales, ifnull(sum(share * net), 0) AS net_sales,
       ifnull(sum(share * cost), 0) AS cogs, net_sales - cogs AS margin
FROM linked GROUP BY 1, 2
