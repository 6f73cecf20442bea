WITH kept AS (
    SELECT * FROM versions WHERE customer_id IS NOT NULL AND customer_history_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, customer_history_id
        ORDER BY consented_on DESC NULLS LAST, consent DESC NULLS LAST, account_status DESC NULLS LAST) = 1
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_history_id)
              - row_number() OVER (PARTITION BY customer_id, account_status, consent, consented_on
                                   ORDER BY customer_history_id) AS island
    FROM kept
)
SELECT customer_id, min(customer_history_id) AS from_history_id,
       lead(min(customer_history_id)) OVER (PARTITION BY customer_id ORDER BY min(customer_history_id)) AS to_history_id,
       account_status, consent, consented_on AS consent_date, count(*) AS versions, to_history_id IS NULL AS is_current
FROM islands GROUP BY customer_id, account_status, consent, consented_on, island
