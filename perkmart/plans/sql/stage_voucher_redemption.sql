SELECT paid_on AS payment_date, cart_id, customer_number, customer_id, voucher_id, point_cost,
       created_on AS date_create
FROM redemptions
