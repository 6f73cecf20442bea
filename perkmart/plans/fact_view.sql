-- The voucher fact as one statement, for the catalog, which keeps views as SQL text.
-- A side that was just grouped is also joined by a digest of its key. That gives it a shuffle of its
-- own, without which Spark would not split a crowded key of the other side.
-- The merge hints keep the growing tables out of the driver, through which every reading of the view
-- would broadcast them anew. Only the catalogue and the branches are left to Spark's choice.
with receipts as (
    select xxhash64(store_code, ref_no) as digest, store_code, ref_no,
           if(abs(sum(promotion_code_discount)) <= {noise} * sum(abs(promotion_code_discount)),
              0, sum(promotion_code_discount)) as promo
    from {database}.stg_promocode_discount
    group by store_code, ref_no
),
baskets as (
    select btrim(transaction_id, '{blanks}') as trimmed_id,
           sum(sales_before_discount) as gross, sum(product_cogs) as cogs
    from {database}.stg_bucket_sales
    group by transaction_id
),
profiles as (
    select xxhash64(customer_id) as digest, customer_id,
           max(struct(customer_history_id, consent_date)).consent_date as consent_date
    from {database}.stg_customer_history
    group by customer_id
),
sales as (
    select /*+ merge(r, k) */
           s.voucher_code, s.* except (voucher_code, customer_id), s.customer_id as spender_id,
           r.promo, k.gross, k.cogs, b.brand, b.store_name, b.store_type,
           coalesce(voucher_discount, 0) + coalesce(promo, 0) as weight
    from {database}.stg_voucher_sales s
    left join receipts r on r.digest = xxhash64(s.store_code, s.ref_no)
        and r.store_code = s.store_code and r.ref_no = s.ref_no
    left join baskets k on k.trimmed_id = btrim(s.transaction_id, '{blanks}')
    left join {database}.stg_store_branch b on b.store_code = s.store_code
),
-- Spark splits a crowded key on the right of an inner join, but not of a left join. So the codes and
-- the sales get an empty row for each key that they lack, which makes both joins the same.
codes_of_carts as (
    select cart_id, voucher_code, voucher_use_date
    from {database}.stg_voucher_codes where cart_id is not null
    union all
    select /*+ merge(issued) */ cart_id, null, null
    from (select distinct cart_id from {database}.stg_voucher_redemption)
    anti join (select distinct cart_id from {database}.stg_voucher_codes) issued using (cart_id)
),
sales_of_codes as (
    select * from sales where voucher_code is not null
    union all
    select /*+ merge(sold) */ *
    from (select voucher_code from {database}.stg_voucher_codes union select null)
    anti join (select distinct voucher_code from {database}.stg_voucher_sales) sold
        using (voucher_code)
    left join (select * from sales where false) using (voucher_code)
),
linked as (
    select /*+ merge(p, c, s) */
           r.*, p.consent_date, h.voucher_name, h.promotion_name_en, c.voucher_code,
           c.voucher_use_date, s.* except (voucher_code, gross, cogs, weight),
           coalesce(gross, 0) as gross, coalesce(cogs, 0) as cogs,
           coalesce(sales_after_discount, 0) as net, coalesce(weight, 0) as weight
    from {database}.stg_voucher_redemption r
    left join profiles p on p.digest = xxhash64(r.customer_id) and p.customer_id = r.customer_id
    left join {database}.stg_voucher_history h on h.voucher_id = r.voucher_id
    join codes_of_carts c on c.cart_id <=> r.cart_id
    join sales_of_codes s on s.voucher_code <=> c.voucher_code
),
-- How many fact rows each sale of a code makes. Rows are counted before they are joined.
reach as (
    select /*+ merge(c) */ xxhash64(voucher_code) as digest, voucher_code,
           sum(r.copies * c.copies) as copies
    from (select cart_id, voucher_id, count(*) as copies
          from {database}.stg_voucher_redemption group by cart_id, voucher_id) r
    left join {database}.stg_voucher_history using (voucher_id)
    join (select cart_id, voucher_code, count(*) as copies
          from {database}.stg_voucher_codes group by cart_id, voucher_code) c using (cart_id)
    group by voucher_code
),
-- An aggregate and a join, because a window would put all unused vouchers into one task.
transactions as (
    select /*+ merge(c) */
           xxhash64(transaction_id) as digest, transaction_id, sum(weight * copies) as total
    from sales s
    join reach c on c.digest = xxhash64(s.voucher_code) and c.voucher_code = s.voucher_code
    group by transaction_id
    having abs(total) > {noise} * sum(abs(weight) * copies)
),
shares as (
    select /*+ merge(t) */ l.*, l.weight / t.total as share
    from linked l
    left join transactions t
        on t.digest = xxhash64(l.transaction_id) and t.transaction_id <=> l.transaction_id
)
select left(string(payment_date), 7) as redeem_month,
       string(payment_date) as redeem_date,
       if(payment_date is null, null, '00:00:00') as redeem_time,
       voucher_use_date,
       cart_id as redeem_order_id,
       customer_number as redeem_customer_number,
       customer_id as redeem_accountid,
       string(consent_date) as consent_date,
       voucher_id as redeem_voucher_id,
       voucher_name as redeem_product_name,
       promotion_name_en as redeem_promotion_name,
       voucher_code as redeem_voucher_code,
       point_cost as redeem_point,
       if(transaction_id is null, 'voucher_unused', 'voucher_used') as voucher_status,
       btrim(transaction_id, '{blanks}') as used_transaction_id,
       left(string(transaction_date), 7) as used_month,
       string(transaction_date) as used_date,
       store_code as used_store_code,
       store_type as used_store_type,
       brand as used_brand,
       store_name as used_store_name,
       spender_id as used_customer_id,
       gross as sales_before_discount,
       {gross} as allocated_sales_before_discount,
       net as sales_after_discount,
       {net} as allocated_sales_after_discount,
       coalesce(qty, 0) as qty,
       weight as total_discount,
       coalesce(voucher_discount, 0) as voucher_discount,
       coalesce(promo, 0) as promotion_code_discount,
       {cost} as bucket_product_cogs,
       {cogs} as allocated_product_cogs
from shares
