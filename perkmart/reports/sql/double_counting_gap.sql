SELECT strftime(paid_on, '%Y-%m') AS redeem_month, count(*) AS fact_rows,
       sum(gross) AS plain_gross, ifnull(sum(share * gross), 0) AS allocated_gross,
       sum(net) AS plain_net, ifnull(sum(share * net), 0) AS allocated_net,
       plain_net / nullif(round(allocated_net, 9), 0) AS net_overstatement
FROM linked GROUP BY 1
