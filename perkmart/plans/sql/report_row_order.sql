SELECT row_number() OVER (ORDER BY paid_on NULLS FIRST, cart_id NULLS FIRST) AS row_no,
       paid_on::VARCHAR AS redeem_date, cart_id AS redeem_order_id
FROM linked
