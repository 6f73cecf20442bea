SELECT voucher_id,
       CASE WHEN age IS NULL THEN 'undated' WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90'
            WHEN age <= 180 THEN '91-180' WHEN age <= 365 THEN '181-365' ELSE '366+' END AS age_band,
       count(*) AS vouchers, count(DISTINCT customer_id) AS customers, ifnull(sum(point_cost), 0)::BIGINT AS points
FROM (SELECT *, max(paid_on) OVER () - paid_on AS age FROM redemptions) r
WHERE NOT EXISTS (FROM spent s WHERE s.cart_id = r.cart_id AND s.transaction_id IS NOT NULL)
GROUP BY 1, 2
