WITH RECURSIVE ties AS (
    SELECT DISTINCT customer_id, customer_number FROM voucher_redemption WHERE customer_id IS NOT NULL
),
reach(origin, customer_id) AS (
    SELECT customer_id, customer_id FROM ties
    UNION SELECT origin, b.customer_id
          FROM reach JOIN ties a USING (customer_id) JOIN ties b USING (customer_number) WHERE b.customer_id > origin
),
members AS (SELECT customer_id, min(origin) AS person_id FROM reach GROUP BY customer_id)
SELECT customer_id, person_id, accounts, cards
FROM members
JOIN (SELECT person_id, count(DISTINCT customer_id) AS accounts, count(DISTINCT customer_number) AS cards
      FROM members JOIN ties USING (customer_id) GROUP BY person_id) USING (person_id)
