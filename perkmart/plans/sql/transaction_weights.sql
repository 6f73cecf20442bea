SELECT * REPLACE (round(percent + sign(percent) * 1e-9, 2) + 0 AS percent)
FROM (SELECT trimmed_id AS transaction_id, voucher_code, weight,
             sum(weight) OVER (PARTITION BY s.transaction_id) AS transaction_weight,
             weight / nullif(round(transaction_weight, 9), 0) * 100 AS percent
      FROM weighted_sales s)
