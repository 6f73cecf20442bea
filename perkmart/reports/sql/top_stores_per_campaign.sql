SELECT voucher_id, (row_number() OVER (PARTITION BY voucher_id ORDER BY vouchers DESC, store_code))::INT AS store_rank,
       store_code, vouchers, vouchers / sum(vouchers) OVER (PARTITION BY voucher_id) AS campaign_share
FROM (SELECT voucher_id, store_code, count(DISTINCT voucher_code) AS vouchers FROM spent
      WHERE voucher_id IS NOT NULL AND transaction_id IS NOT NULL AND store_code IS NOT NULL GROUP BY ALL)
QUALIFY store_rank <= 5
