SELECT *,
       CASE WHEN gross IS NULL OR net IS NULL THEN 'incomplete'
            WHEN abs(gross - promo_total - net) < 0.005 THEN 'promo_only'
            WHEN abs(gross - promo_total - voucher_total - net) < 0.005 THEN 'promo_plus_voucher'
            WHEN net - gross >= 0.005 THEN 'net_above_gross'
            ELSE 'unexplained' END AS verdict
FROM (SELECT s.trimmed_id AS transaction_id,
             (SELECT sum(gross) FROM baskets b WHERE b.trimmed_id = s.trimmed_id) AS gross,
             max(sales_after_discount) AS net, ifnull(sum(voucher_discount), 0) AS voucher_total,
             sum(promo) FILTER (row_in_receipt = 1) AS promo_total
      FROM (SELECT *, row_number() OVER (PARTITION BY trimmed_id, store_code, ref_no) AS row_in_receipt
            FROM weighted_sales WHERE trimmed_id IS NOT NULL) s
      GROUP BY s.trimmed_id)
