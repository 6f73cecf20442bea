WITH timed AS (
    SELECT cart_id, voucher_id, used, if(used, used_on, (SELECT max(paid_on) FROM redemptions)) - paid_on AS t
    FROM carts WHERE NOT used OR used_on >= paid_on
),
hazards AS (
    SELECT voucher_id, t,
           count(*) / (SELECT count(*) FROM timed o
                       WHERE o.voucher_id IS NOT DISTINCT FROM u.voucher_id AND o.t >= u.t) AS hazard
    FROM timed u WHERE used GROUP BY voucher_id, t
),
outlook AS (
    SELECT c.voucher_id, used, if(used, 0, product(1 - ifnull(hazard, 0))) AS stays_unused
    FROM timed c LEFT JOIN hazards h ON h.voucher_id IS NOT DISTINCT FROM c.voucher_id AND h.t > c.t
    GROUP BY cart_id, c.voucher_id, used
),
discounts AS (
    SELECT voucher_id, avg(voucher_discount) AS discount
    FROM (SELECT DISTINCT voucher_id, voucher_code, trimmed_id, voucher_discount
          FROM voucher_redemption JOIN voucher_codes USING (cart_id) JOIN sales USING (voucher_code))
    WHERE trimmed_id IS NOT NULL GROUP BY voucher_id
)
SELECT o.voucher_id, count(*) FILTER (NOT used) AS open_carts, open_carts - sum(stays_unused) AS expected_uses,
       avg(stays_unused) AS breakage_rate, expected_uses * max(discount) AS expected_discount
FROM outlook o LEFT JOIN discounts d ON d.voucher_id IS NOT DISTINCT FROM o.voucher_id
GROUP BY o.voucher_id
