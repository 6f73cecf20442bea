WITH appearances AS (
    SELECT cell['cart_id']::BIGINT AS cart_id, cell['customer_id']::BIGINT AS customer_id,
           cell['voucher_id']::BIGINT AS voucher_id, cell['point_cost']::BIGINT AS point_cost, drop_date
    FROM records SEMI JOIN loadable USING (file_id)
    WHERE table_name = 'voucher_redemption' AND cell['cart_id'] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cart_id, drop_date
        ORDER BY point_cost DESC NULLS LAST, voucher_id DESC NULLS LAST, customer_id DESC NULLS LAST) = 1
),
compared AS (
    SELECT *, row_number() OVER days > 1 AND [customer_id, voucher_id, point_cost]
                  IS DISTINCT FROM lag([customer_id, voucher_id, point_cost]) OVER days AS changed
    FROM appearances WINDOW days AS (PARTITION BY cart_id ORDER BY drop_date)
)
SELECT cart_id, customer_id, voucher_id, point_cost, min(drop_date) OVER cart AS first_seen, drop_date AS last_seen,
       (sum(changed::INT) OVER cart)::INT AS updates,
       drop_date < (SELECT max(drop_date) FROM loadable WHERE table_name = 'voucher_redemption') AS withdrawn
FROM compared WINDOW cart AS (PARTITION BY cart_id)
QUALIFY drop_date = max(drop_date) OVER cart
