SELECT cart_id, payment_date, paid_on AS parsed_date, strftime(paid_on, '%Y-%m') AS redeem_month,
       paid_on::VARCHAR AS redeem_date, paid_on::TIMESTAMP::TIME::VARCHAR AS redeem_time
FROM redemptions
