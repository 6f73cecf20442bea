SELECT redeemer_id, spender_id, count(DISTINCT voucher_code) AS vouchers, count(DISTINCT trimmed_id) AS transactions,
       min(sold_on) AS first_date, max(sold_on) AS last_date,
       EXISTS (FROM transfers back WHERE back.redeemer_id = t.spender_id AND back.spender_id = t.redeemer_id) AS mutual
FROM transfers t GROUP BY redeemer_id, spender_id
