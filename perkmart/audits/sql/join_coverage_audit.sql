WITH tries(link, keyed, found) AS (
    SELECT 'redemption_catalog', voucher_id IS NOT NULL,
           voucher_id IN (SELECT voucher_id FROM voucher_history) FROM voucher_redemption
    UNION ALL SELECT 'redemption_code', cart_id IS NOT NULL,
           cart_id IN (SELECT cart_id FROM voucher_codes) FROM voucher_redemption
    UNION ALL SELECT 'redemption_profile', customer_id IS NOT NULL,
           customer_id IN (SELECT customer_id FROM customer_history) FROM voucher_redemption
    UNION ALL SELECT 'code_sale', voucher_code IS NOT NULL,
           voucher_code IN (SELECT voucher_code FROM voucher_sales) FROM voucher_codes
    UNION ALL SELECT 'sale_promo', store_code IS NOT NULL AND ref_no IS NOT NULL,
           EXISTS (FROM receipts p WHERE p.store_code = s.store_code AND p.ref_no = s.ref_no) FROM voucher_sales s
    UNION ALL SELECT 'sale_branch', store_code IS NOT NULL,
           store_code IN (SELECT store_code FROM store_branch) FROM voucher_sales
    UNION ALL SELECT 'sale_basket', trimmed_id IS NOT NULL,
           trimmed_id IN (SELECT trimmed_id FROM baskets) FROM sales
)
SELECT link, count(keyed) AS left_rows, count(*) FILTER (NOT keyed) AS null_key_rows,
       count(*) FILTER (found) AS matched_rows, count(*) FILTER (keyed AND found IS NOT TRUE) AS orphan_rows
FROM (VALUES ('redemption_catalog'), ('redemption_code'), ('redemption_profile'), ('code_sale'),
             ('sale_promo'), ('sale_branch'), ('sale_basket')) links(link)
LEFT JOIN tries USING (link)
GROUP BY link
