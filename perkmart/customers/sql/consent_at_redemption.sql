WITH consent_days AS (SELECT DISTINCT customer_id, consented_on AS day FROM versions WHERE folded_consent = 'yes')
SELECT *, CASE WHEN payment_date IS NULL THEN 'undated'
               WHEN prior_consent_date IS NOT NULL THEN 'consented_before'
               WHEN next_consent_date IS NOT NULL THEN 'consented_later'
               ELSE 'never_consented' END AS timing
FROM (SELECT cart_id, customer_id, paid_on AS payment_date,
             (SELECT max(day) FROM consent_days c WHERE c.customer_id = r.customer_id AND day <= paid_on)
                 AS prior_consent_date,
             (SELECT min(day) FROM consent_days c WHERE c.customer_id = r.customer_id AND day > paid_on)
                 AS next_consent_date
      FROM redemptions r)
