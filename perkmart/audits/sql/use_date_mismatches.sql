SELECT * FROM (
    SELECT c.voucher_code,
           CASE WHEN min(recorded_on) IS NOT NULL AND count(s.transaction_id) = 0 THEN 'dated_without_sale'
                WHEN min(recorded_on) IS NULL AND count(s.transaction_id) > 0 THEN 'sale_without_date'
                WHEN min(recorded_on) <> min(sold_on) THEN 'different_day' END AS issue,
           min(recorded_on) AS recorded_date, min(sold_on) AS sale_date,
           (sale_date - recorded_date)::INT AS day_gap
    FROM codes c LEFT JOIN sales s ON s.voucher_code = c.voucher_code AND s.transaction_id IS NOT NULL
    WHERE c.voucher_code IS NOT NULL
    GROUP BY c.voucher_code)
WHERE issue IS NOT NULL
