SELECT * EXCLUDE (consented_on, folded_consent, folded_status) REPLACE (consented_on AS consent_date) FROM versions
