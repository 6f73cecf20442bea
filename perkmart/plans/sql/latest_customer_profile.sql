SELECT customer_id, customer_history_id, account_status, consent, consented_on AS consent_date,
       version_count AS versions
FROM profiles
