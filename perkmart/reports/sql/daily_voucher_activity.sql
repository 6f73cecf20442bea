WITH events AS (
    SELECT paid_on AS day, true AS is_redemption, point_cost FROM redemptions
    UNION ALL SELECT sold_on, false, NULL FROM sales WHERE transaction_id IS NOT NULL
),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM events)
SELECT *, sum(redeemed) OVER (ORDER BY activity_date ROWS 6 PRECEDING) / 7 AS redeemed_7d_avg,
       (sum(redeemed - used) OVER (ORDER BY activity_date))::BIGINT AS outstanding
FROM (SELECT day AS activity_date, count(*) FILTER (is_redemption) AS redeemed,
             count(*) FILTER (NOT is_redemption) AS used, ifnull(sum(point_cost), 0)::BIGINT AS points
      FROM calendar LEFT JOIN events USING (day) GROUP BY day)
