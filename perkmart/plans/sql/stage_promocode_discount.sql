SELECT * FROM promocode_discount
