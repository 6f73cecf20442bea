WITH timed AS (
    SELECT voucher_id, used, if(used, used_on, (SELECT max(paid_on) FROM redemptions)) - paid_on AS t
    FROM carts WHERE NOT used OR used_on >= paid_on
),
days AS (
    SELECT voucher_id, day, count(*) FILTER (used AND t = day) AS uses, count(*) FILTER (t >= day) AS at_risk
    FROM timed, range(91) days(day) GROUP BY ALL
)
SELECT voucher_id, horizon_days, sum(uses)::BIGINT AS used_carts,
       1 - product(if(uses > 0, 1 - uses / at_risk, 1)) AS used_share
FROM days JOIN (VALUES (7), (14), (30), (60), (90)) horizons(horizon_days) ON day <= horizon_days
GROUP BY ALL
