SELECT paid_on AS redeem_date, voucher_id, count(*) AS redemptions, ifnull(sum(point_cost), 0)::BIGINT AS points,
       count(*) FILTER (created_on > paid_on) AS late_rows
FROM redemptions WHERE paid_on IS NOT NULL GROUP BY ALL
