-- Every basket with its first booking and its gross sales.
purchases AS (
    SELECT trimmed_id, customer_id, bought_on, ifnull(gross, 0) AS gross
    FROM (SELECT regexp_replace(transaction_id, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS trimmed_id,
                 customer_id,
                 CASE WHEN regexp_full_match(basket_date, '\d{4}-\d\d?-\d\d?') AND basket_date NOT LIKE '0000%'
                      THEN try_cast(basket_date AS DATE)
                      WHEN regexp_full_match(basket_date, '\d\d?/\d\d?/\d{4}') AND basket_date NOT LIKE '%0000'
                      THEN try_strptime(basket_date, '%m/%d/%Y')::DATE END AS bought_on
          FROM basket_headers)
    LEFT JOIN (SELECT regexp_replace(transaction_id, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS trimmed_id,
                      sum(sales_before_discount) AS gross
               FROM bucket_sales GROUP BY ALL) USING (trimmed_id)
    WHERE trimmed_id IS NOT NULL AND customer_id IS NOT NULL AND bought_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trimmed_id ORDER BY bought_on, customer_id) = 1
)
