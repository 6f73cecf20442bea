WITH touches AS (
    SELECT trimmed_id, gross, voucher_id, max(start_date) AS mailed_on
    FROM purchases p
    LEFT JOIN campaign_audience a ON a.customer_id = p.customer_id AND mailed
        AND voucher_id IS NOT NULL AND bought_on - start_date BETWEEN 0 AND 55
    GROUP BY ALL
)
SELECT voucher_id, count(*) AS baskets, sum(gross) AS touched_sales, sum(gross / campaigns) AS shared_sales,
       sum(if(recency = 1, gross / ties, 0)) AS last_touch_sales
FROM (SELECT *, count(*) OVER (PARTITION BY trimmed_id) AS campaigns,
             count(*) OVER (PARTITION BY trimmed_id, mailed_on) AS ties,
             rank() OVER (PARTITION BY trimmed_id ORDER BY mailed_on DESC) AS recency
      FROM touches)
GROUP BY voucher_id
