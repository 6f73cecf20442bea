SELECT strftime(paid_on, '%Y-%m') AS redeem_month, count(*) FILTER (NOT is_late) AS rows_before,
       count(*) AS rows_after, ifnull(sum(point_cost), 0)::BIGINT AS points_after, bool_or(is_late) AS rewritten
FROM (SELECT *, ifnull(created_on >= '2025-12-01', false) AS is_late FROM redemptions)
GROUP BY 1
