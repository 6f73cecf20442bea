SELECT voucher_code, count(DISTINCT trimmed_id) AS uses, count(DISTINCT store_code) AS stores,
       count(DISTINCT customer_id) AS spenders, min(sold_on) AS first_date, max(sold_on) AS last_date,
       sum(value) FILTER (row_in_use = 1) - max(value) AS excess_discount
FROM (SELECT *, ifnull(max(voucher_discount) OVER one_use, 0) AS value, row_number() OVER one_use AS row_in_use
      FROM sales WHERE voucher_code IS NOT NULL AND trimmed_id IS NOT NULL
      WINDOW one_use AS (PARTITION BY voucher_code, trimmed_id))
GROUP BY voucher_code HAVING uses > 1
