SELECT store_code, ref_no, promo AS total_promo_discount, lines AS promo_lines FROM receipts
