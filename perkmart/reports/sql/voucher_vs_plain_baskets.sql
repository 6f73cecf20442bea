SELECT if(trimmed_id IN (SELECT trimmed_id FROM sales), 'voucher', 'plain') AS basket_kind,
       count(*) AS baskets, sum(lines)::BIGINT AS basket_lines, sum(gross) AS gross_sales, sum(cost) AS cogs,
       list(gross ORDER BY gross)[(count(*) + 1) // 2] AS median_gross,
       (gross_sales - cogs) / nullif(round(gross_sales, 9), 0) AS margin_rate
FROM (SELECT trimmed_id, count(*) AS lines, ifnull(sum(sales_before_discount), 0) AS gross,
             ifnull(sum(product_cogs), 0) AS cost
      FROM basket_lines WHERE trimmed_id IS NOT NULL GROUP BY trimmed_id)
GROUP BY 1
