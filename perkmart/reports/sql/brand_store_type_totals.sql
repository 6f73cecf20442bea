SELECT ['brand_type', 'brand', 'type', 'total'][grouping(brand, store_type) + 1] AS level, brand, store_type,
       count(*) AS vouchers, count(DISTINCT trimmed_id) AS transactions,
       ifnull(sum(share * net), 0) AS net_sales, ifnull(sum(share * cost), 0) AS cogs
FROM linked WHERE transaction_id IS NOT NULL GROUP BY CUBE (brand, store_type)
