SELECT voucher_id, used_early, len(waits) AS carts, list_avg(waits) AS mean_days,
       waits[(len(waits) * 50 + 99) // 100] AS median_days,
       waits[(len(waits) * 90 + 99) // 100] AS p90_days, waits[-1] AS max_days
FROM (SELECT voucher_id, count(*) FILTER (wait < 0) AS used_early,
             ifnull(list(wait ORDER BY wait) FILTER (wait >= 0), []) AS waits
      FROM (SELECT voucher_id, (used_on - paid_on)::INT AS wait FROM carts WHERE used_on IS NOT NULL)
      GROUP BY voucher_id)
