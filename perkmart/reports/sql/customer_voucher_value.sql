SELECT customer_id, count(*) AS redemptions, count(transaction_id) AS used,
       count(transaction_id) FILTER (spender_id <> customer_id) AS used_by_others,
       ifnull(sum(point_cost), 0)::BIGINT AS points,
       ifnull(sum(share * net), 0) AS net_sales, ifnull(sum(share * cost), 0) AS cogs
FROM linked WHERE customer_id IS NOT NULL GROUP BY customer_id
