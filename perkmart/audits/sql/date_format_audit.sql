SELECT column_name, shape, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS row_share,
       min(day) AS first_date, max(day) AS last_date
FROM (SELECT column_name, coalesce(iso, slash) AS day,
             CASE WHEN text IS NULL THEN 'missing'
                  WHEN iso IS NOT NULL THEN 'iso'
                  WHEN slash IS NOT NULL THEN 'slash'
                  WHEN text = '1900-01-00' THEN 'placeholder'
                  WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}') THEN 'impossible'
                  ELSE 'other' END AS shape
      FROM (SELECT 'voucher_redemption.payment_date' AS column_name, payment_date AS text FROM voucher_redemption
            UNION ALL SELECT 'voucher_redemption.date_create', date_create FROM voucher_redemption
            UNION ALL SELECT 'voucher_codes.voucher_use_date', voucher_use_date FROM voucher_codes
            UNION ALL SELECT 'voucher_sales.transaction_date', transaction_date FROM voucher_sales
            UNION ALL SELECT 'customer_history.consent_date', consent_date FROM customer_history)
      LEFT JOIN date_texts USING (text))
GROUP BY column_name, shape
