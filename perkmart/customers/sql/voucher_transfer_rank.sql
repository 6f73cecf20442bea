WITH RECURSIVE edges AS (
    SELECT redeemer_id, spender_id, count(DISTINCT voucher_code) AS weight,
           weight / sum(weight) OVER (PARTITION BY redeemer_id) AS fraction
    FROM transfers GROUP BY redeemer_id, spender_id
),
nodes AS (
    SELECT *, count(*) OVER () AS n
    FROM (SELECT redeemer_id AS customer_id FROM edges UNION SELECT spender_id FROM edges)
),
scores(iteration, customer_id, score) AS (
    SELECT 0, customer_id, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, customer_id, 0.15 / n + 0.85 * (
               ifnull(inflow, 0)
               + sum(if(customer_id IN (SELECT redeemer_id FROM edges), 0, score)) OVER () / n)
    FROM scores JOIN nodes USING (customer_id)
    LEFT JOIN (SELECT spender_id AS customer_id, sum(score * fraction) AS inflow
               FROM scores JOIN edges ON redeemer_id = scores.customer_id GROUP BY spender_id) USING (customer_id)
    WHERE iteration < 20
)
SELECT customer_id, score,
       (SELECT ifnull(sum(weight), 0) FROM edges WHERE spender_id = customer_id)::BIGINT AS vouchers_received
FROM scores WHERE iteration = 20
