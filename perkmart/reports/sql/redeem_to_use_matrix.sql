SELECT strftime(paid_on, '%Y-%m') AS redeem_month, count(*) AS carts,
       count(*) FILTER (months < 0) AS earlier, count(*) FILTER (months = 0) AS same_month,
       count(*) FILTER (months = 1) AS next_month, count(*) FILTER (months = 2) AS second_month,
       count(*) FILTER (months >= 3) AS later, count(*) FILTER (used AND used_on IS NULL) AS used_undated,
       count(*) FILTER (NOT used) AS unused
FROM (SELECT *, date_diff('month', date_trunc('month', paid_on), date_trunc('month', used_on)) AS months FROM carts)
GROUP BY 1
