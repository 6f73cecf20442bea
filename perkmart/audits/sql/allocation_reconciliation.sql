SELECT *,
       CASE WHEN allocated_gross IS NULL THEN 'unallocated'
            WHEN abs(allocated_gross - basket_gross) <= 0.011 * fact_rows THEN 'balanced'
            ELSE 'unbalanced' END AS status
FROM (SELECT f.trimmed_id AS transaction_id, count(*) AS fact_rows,
             (SELECT ifnull(sum(gross), 0) FROM baskets b WHERE b.trimmed_id = f.trimmed_id) AS basket_gross,
             sum(f.allocated_gross) AS allocated_gross
      FROM in_cents f WHERE trimmed_id IS NOT NULL GROUP BY f.trimmed_id)
