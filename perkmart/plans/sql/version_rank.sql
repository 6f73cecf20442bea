SELECT row_number() OVER (
           PARTITION BY customer_id
           ORDER BY customer_history_id DESC NULLS LAST, consented_on DESC NULLS LAST,
                    consent DESC NULLS LAST, account_status DESC NULLS LAST) AS row_num,
       customer_id, customer_history_id, consented_on AS consent_date, consent, account_status
FROM versions
