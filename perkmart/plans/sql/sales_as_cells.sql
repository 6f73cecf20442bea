SELECT ifnull(COLUMNS(*)::VARCHAR, '')
FROM (SELECT * EXCLUDE (trimmed_id, iso_sold_on, sold_on) REPLACE (iso_sold_on AS transaction_date) FROM sales)
