SELECT *,
       (5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER () + 1)::INT AS recency_score,
       (5 * (rank() OVER (ORDER BY active_days) - 1) // count(*) OVER () + 1)::INT AS frequency_score,
       (5 * (rank() OVER (ORDER BY points) - 1) // count(*) OVER () + 1)::INT AS points_score
FROM (SELECT customer_id, max(paid_on) AS last_date, count(DISTINCT paid_on) AS active_days,
             ifnull(sum(point_cost), 0)::BIGINT AS points
      FROM (SELECT DISTINCT * FROM redemptions)
      WHERE customer_id IS NOT NULL AND paid_on IS NOT NULL GROUP BY customer_id)
