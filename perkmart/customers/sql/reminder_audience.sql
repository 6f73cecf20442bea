SELECT customer_id, count(DISTINCT cart_id) AS open_carts, min(paid_on) AS oldest_date, consented_on AS consent_date
FROM redemptions JOIN profiles USING (customer_id)
WHERE folded_consent = 'yes' AND folded_status = 'active'
  AND cart_id IN (SELECT cart_id FROM spent GROUP BY cart_id
                  HAVING count(voucher_code) > 0 AND count(transaction_id) = 0)
GROUP BY customer_id, consented_on
