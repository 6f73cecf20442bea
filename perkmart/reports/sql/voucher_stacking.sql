SELECT voucher_count, count(*) AS transactions, sum(discount) AS voucher_discount, sum(net) AS net_sales,
       sum(net) / count(*) AS mean_net_sales
FROM (SELECT count(*) AS voucher_count, ifnull(sum(discount), 0) AS discount, ifnull(max(net), 0) AS net
      FROM (SELECT trimmed_id, voucher_code, max(voucher_discount) AS discount, max(sales_after_discount) AS net
            FROM sales WHERE trimmed_id IS NOT NULL AND voucher_code IS NOT NULL GROUP BY ALL)
      GROUP BY trimmed_id)
GROUP BY voucher_count
