WITH RECURSIVE contacts(a, b) AS (
    SELECT redeemer_id, spender_id FROM transfers UNION SELECT spender_id, redeemer_id FROM transfers
),
-- A group's smallest customer has no smaller contact, so it is enough to spread from such ones.
reach(origin, customer_id) AS (
    SELECT a, a FROM contacts GROUP BY a HAVING min(b) > a
    UNION SELECT origin, b FROM reach JOIN contacts ON a = customer_id WHERE b > origin
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size,
       (SELECT count(*) FROM contacts WHERE a = customer_id) AS contacts
FROM reach GROUP BY customer_id
