SELECT folded_status AS account_status, folded_consent AS consent, count(*) AS customers,
       count(consented_on) AS with_consent_date
FROM profiles WHERE customer_id IS NOT NULL GROUP BY 1, 2
