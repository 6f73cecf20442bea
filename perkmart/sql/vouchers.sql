-- The raw tables with dates read and ids trimmed.
date_texts AS (
    SELECT text,
           CASE WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?') AND text NOT LIKE '0000%'
                THEN try_cast(text AS DATE) END AS iso,
           CASE WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') AND text NOT LIKE '%0000'
                THEN try_strptime(text, '%m/%d/%Y')::DATE END AS slash
    FROM (SELECT payment_date AS text FROM voucher_redemption
          UNION SELECT date_create FROM voucher_redemption
          UNION SELECT voucher_use_date FROM voucher_codes
          UNION SELECT transaction_date FROM voucher_sales
          UNION SELECT consent_date FROM customer_history)
),
trimmed_texts AS (
    SELECT text, trimmed,
           translate(trimmed, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (SELECT text, regexp_replace(text, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS trimmed
          FROM (SELECT transaction_id AS text FROM voucher_sales
                UNION SELECT transaction_id FROM bucket_sales
                UNION SELECT voucher_code FROM voucher_sales
                UNION SELECT voucher_code FROM voucher_codes
                UNION SELECT consent FROM customer_history
                UNION SELECT account_status FROM customer_history))
),
redemptions AS (
    SELECT r.*, paid.iso AS paid_on, created.iso AS created_on
    FROM voucher_redemption r
    LEFT JOIN date_texts paid ON paid.text = r.payment_date
    LEFT JOIN date_texts created ON created.text = r.date_create
),
codes AS (
    SELECT c.*, d.iso AS recorded_on
    FROM voucher_codes c LEFT JOIN date_texts d ON d.text = c.voucher_use_date
),
sales AS (
    SELECT s.*, t.trimmed AS trimmed_id, d.iso AS iso_sold_on, coalesce(d.iso, d.slash) AS sold_on
    FROM voucher_sales s
    LEFT JOIN date_texts d ON d.text = s.transaction_date
    LEFT JOIN trimmed_texts t ON t.text = s.transaction_id
),
basket_lines AS (
    SELECT b.*, t.trimmed AS trimmed_id
    FROM bucket_sales b LEFT JOIN trimmed_texts t ON t.text = b.transaction_id
),
versions AS (
    SELECT h.*, d.iso AS consented_on, c.folded AS folded_consent, a.folded AS folded_status
    FROM customer_history h
    LEFT JOIN date_texts d ON d.text = h.consent_date
    LEFT JOIN trimmed_texts c ON c.text = h.consent
    LEFT JOIN trimmed_texts a ON a.text = h.account_status
),

-- One row per customer, receipt and basket spelling.
profiles AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS version_count
    FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY customer_history_id DESC NULLS LAST, consented_on DESC NULLS LAST,
                 consent DESC NULLS LAST, account_status DESC NULLS LAST) = 1
),
receipts AS (
    SELECT store_code, ref_no, sum(promotion_code_discount) AS promo, count(*) AS lines
    FROM promocode_discount GROUP BY ALL
),
baskets AS (
    SELECT transaction_id, trimmed_id, sum(sales_before_discount) AS gross, sum(product_cogs) AS cost
    FROM basket_lines GROUP BY ALL
),
weighted_sales AS (
    SELECT s.*, coalesce(p.promo, 0) AS promo,
           coalesce(s.voucher_discount, 0) + coalesce(p.promo, 0) AS weight
    FROM sales s LEFT JOIN receipts p USING (store_code, ref_no)
),

-- Redemptions with their codes and sales, and then with everything else: the rows of the fact.
spent AS (
    SELECT r.*, c.voucher_code, c.recorded_on, s.customer_id AS spender_id,
           s.* EXCLUDE (customer_id, voucher_code, weight), coalesce(s.weight, 0) AS weight
    FROM redemptions r
    LEFT JOIN codes c ON c.cart_id = r.cart_id
    LEFT JOIN weighted_sales s ON s.voucher_code = c.voucher_code
),
linked AS (
    SELECT spent.*, product.* EXCLUDE (voucher_id), store.* EXCLUDE (store_code),
           coalesce(basket.gross, 0) AS gross, coalesce(basket.cost, 0) AS cost,
           coalesce(sales_after_discount, 0) AS net,
           weight / nullif(round(sum(weight) OVER (PARTITION BY spent.transaction_id), 9), 0) AS share
    FROM spent
    LEFT JOIN voucher_history product USING (voucher_id)
    LEFT JOIN store_branch store USING (store_code)
    LEFT JOIN baskets basket USING (trimmed_id)
),
-- Halves go away from zero; the small nudge lifts a half that floating point left just short.
in_cents AS (
    SELECT *,
           round(share * gross + sign(share * gross) * 1e-9, 2) + 0 AS allocated_gross,
           round(share * net + sign(share * net) * 1e-9, 2) + 0 AS allocated_net,
           round(share * cost + sign(share * cost) * 1e-9, 2) + 0 AS allocated_cost,
           round(cost + sign(cost) * 1e-9, 2) + 0 AS rounded_cost
    FROM linked
),
fact AS (
    SELECT strftime(paid_on, '%Y-%m') AS redeem_month,
           paid_on::VARCHAR AS redeem_date,
           paid_on::TIMESTAMP::TIME::VARCHAR AS redeem_time,
           recorded_on AS voucher_use_date,
           cart_id AS redeem_order_id,
           customer_number AS redeem_customer_number,
           customer_id AS redeem_accountid,
           (SELECT consented_on::VARCHAR FROM profiles p WHERE p.customer_id = r.customer_id) AS consent_date,
           voucher_id AS redeem_voucher_id,
           voucher_name AS redeem_product_name,
           promotion_name_en AS redeem_promotion_name,
           voucher_code AS redeem_voucher_code,
           point_cost AS redeem_point,
           if(transaction_id IS NULL, 'voucher_unused', 'voucher_used') AS voucher_status,
           trimmed_id AS used_transaction_id,
           strftime(iso_sold_on, '%Y-%m') AS used_month,
           iso_sold_on::VARCHAR AS used_date,
           store_code AS used_store_code,
           store_type AS used_store_type,
           brand AS used_brand,
           store_name AS used_store_name,
           spender_id AS used_customer_id,
           gross AS sales_before_discount,
           allocated_gross AS allocated_sales_before_discount,
           net AS sales_after_discount,
           allocated_net AS allocated_sales_after_discount,
           ifnull(qty, 0) AS qty,
           weight AS total_discount,
           ifnull(voucher_discount, 0) AS voucher_discount,
           ifnull(promo, 0) AS promotion_code_discount,
           rounded_cost AS bucket_product_cogs,
           allocated_cost AS allocated_product_cogs
    FROM in_cents r
),
check_failures AS (
    SELECT 'order_id_not_null' AS check_name, NULL::VARCHAR AS offending_value, count(*) AS fact_rows
    FROM linked WHERE cart_id IS NULL HAVING count(*) > 0
    UNION ALL
    SELECT 'order_id_unique', cart_id::VARCHAR, count(*)
    FROM linked WHERE cart_id IS NOT NULL GROUP BY cart_id HAVING count(*) > 1
    UNION ALL
    SELECT 'transaction_exists', trimmed_id, count(*)
    FROM linked ANTI JOIN voucher_sales s ON s.transaction_id = linked.trimmed_id
    WHERE trimmed_id IS NOT NULL GROUP BY trimmed_id
    UNION ALL
    SELECT 'code_not_null', cart_id::VARCHAR, count(*)
    FROM linked WHERE voucher_code IS NULL GROUP BY cart_id
),

-- One row per dated cart with its first use, and one per voucher that someone else spent.
carts AS (
    SELECT cart_id, min(voucher_id) AS voucher_id, min(paid_on) AS paid_on,
           bool_or(transaction_id IS NOT NULL) AS used,
           min(sold_on) FILTER (transaction_id IS NOT NULL) AS used_on
    FROM spent WHERE cart_id IS NOT NULL GROUP BY cart_id HAVING min(paid_on) IS NOT NULL
),
transfers AS (
    SELECT customer_id AS redeemer_id, spender_id, voucher_code, trimmed_id, sold_on
    FROM spent WHERE transaction_id IS NOT NULL AND customer_id <> spender_id
)
