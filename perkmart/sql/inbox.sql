-- Each listed file with its table and that table's columns.
manifest(file_name, table_name, wanted) AS (VALUES
    ('voucher_redemption.csv', 'voucher_redemption',
     ['payment_date', 'cart_id', 'customer_number', 'customer_id', 'voucher_id', 'point_cost', 'date_create']),
    ('voucher_code.csv', 'voucher_codes', ['cart_id', 'voucher_code', 'voucher_use_date']),
    ('voucher_sales.csv', 'voucher_sales',
     ['transaction_id', 'customer_id', 'transaction_date', 'store_code', 'ref_no',
      'sales_after_discount', 'qty', 'voucher_code', 'voucher_discount']),
    ('promocode_discount.csv', 'promocode_discount', ['store_code', 'ref_no', 'promotion_code_discount']),
    ('bucket_sales.csv', 'bucket_sales', ['transaction_id', 'sales_before_discount', 'product_cogs']),
    ('customer.csv', 'customer_history',
     ['customer_history_id', 'customer_id', 'account_status', 'consent', 'consent_date']),
    ('voucher_history.csv', 'voucher_history', ['voucher_id', 'voucher_name', 'promotion_name_en']),
    ('branch.csv', 'store_branch', ['store_code', 'brand', 'store_name', 'store_type'])
),

-- Headers (without a line id) and lines, split into unquoted cells; null if misquoted.
split_texts AS (
    SELECT file_id, line_id, line,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)*')
                THEN list_transform(
                    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
                    lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell))
           END AS cells
    FROM (SELECT file_id, line_id, line FROM inbox_lines
          UNION ALL SELECT file_id, NULL, regexp_replace(header, '^\x{FEFF}', '') FROM inbox_files)
),
headers AS (
    SELECT f.file_id, f.drop_date, f.file_name, m.table_name, m.wanted, t.cells AS names
    FROM inbox_files f
    JOIN split_texts t ON t.file_id = f.file_id AND t.line_id IS NULL
    LEFT JOIN manifest m USING (file_name)
),
classed_lines AS (
    SELECT h.*, t.line_id, t.line, t.cells,
           CASE WHEN t.line = '' THEN 'empty'
                WHEN h.names IS NULL OR t.cells IS NULL OR len(t.cells) > len(h.names) THEN 'broken'
                ELSE 'record' END AS kind
    FROM split_texts t JOIN headers h USING (file_id)
    WHERE t.line_id IS NOT NULL
),
loadable AS (
    SELECT * FROM headers
    WHERE list_has_all(names, wanted)
      AND file_id NOT IN (SELECT file_id FROM classed_lines WHERE kind = 'broken')
),

-- One row per record and header position, with the cell read as text, integer and number.
record_cells AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, ' *[+-]?\d+ *') THEN try_cast(text AS BIGINT) END AS as_integer,
           regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AS is_number,
           CASE WHEN is_number AND isfinite(try_cast(text AS DOUBLE))
                THEN try_cast(text AS DOUBLE) + 0 END AS as_number
    FROM (
        SELECT file_id, drop_date, table_name, wanted, line_id, position, names[position] AS name,
               position = list_position(names, names[position]) AS counts,
               CASE WHEN cells[position] NOT IN (
                   '', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None',
                   'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
                   THEN cells[position] END AS text
        FROM (SELECT *, generate_subscripts(names, 1) AS position FROM classed_lines WHERE kind = 'record'))
),
-- One row per record of a listed file: its table's values by column name, in canonical text.
records AS (
    SELECT file_id, drop_date, table_name, line_id,
           map_from_entries(list((name, CASE
               WHEN name IN ('cart_id', 'customer_number', 'customer_id', 'voucher_id', 'point_cost',
                             'ref_no', 'qty', 'customer_history_id') THEN as_integer::VARCHAR
               WHEN name IN ('sales_after_discount', 'voucher_discount', 'promotion_code_discount',
                             'sales_before_discount', 'product_cogs') THEN as_number::VARCHAR
               ELSE text END) ORDER BY name) FILTER (counts AND list_contains(wanted, name))) AS cell
    FROM record_cells WHERE table_name IS NOT NULL GROUP BY ALL
),

-- For each day and listed file, the file whose records its table holds after that day.
standing AS (
    SELECT days.drop_date, m.file_name, m.table_name,
           arg_max(l.file_id, l.drop_date) AS file_id, max(l.drop_date) AS data_date
    FROM (SELECT DISTINCT drop_date FROM inbox_files) days
    CROSS JOIN manifest m
    LEFT JOIN loadable l ON l.file_name = m.file_name AND l.drop_date <= days.drop_date
    GROUP BY ALL
),
stored AS (
    SELECT s.drop_date, s.table_name, r.cell,
           regexp_replace(r.cell['transaction_id'], '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS trimmed_id
    FROM standing s JOIN records r USING (file_id)
),
daily_fact AS (
    SELECT r.drop_date, r.cell['cart_id']::BIGINT AS cart_id, r.cell['point_cost']::BIGINT AS point_cost,
           c.cell['voucher_code'] AS voucher_code, s.trimmed_id, b.cell['store_name'] AS store_name, k.gross,
           s.trimmed_id IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM stored o WHERE o.table_name = 'voucher_sales' AND o.drop_date = r.drop_date
                                        AND o.cell['transaction_id'] = s.trimmed_id) AS orphan
    FROM (FROM stored WHERE table_name = 'voucher_redemption') r
    LEFT JOIN (FROM stored WHERE table_name = 'voucher_history') h
        ON h.drop_date = r.drop_date AND h.cell['voucher_id'] = r.cell['voucher_id']
    LEFT JOIN (FROM stored WHERE table_name = 'voucher_codes') c
        ON c.drop_date = r.drop_date AND c.cell['cart_id'] = r.cell['cart_id']
    LEFT JOIN (FROM stored WHERE table_name = 'voucher_sales') s
        ON s.drop_date = r.drop_date AND s.cell['voucher_code'] = c.cell['voucher_code']
    LEFT JOIN (FROM stored WHERE table_name = 'store_branch') b
        ON b.drop_date = r.drop_date AND b.cell['store_code'] = s.cell['store_code']
    LEFT JOIN (SELECT drop_date, cell['transaction_id'], trimmed_id,
                      sum(cell['sales_before_discount']::DOUBLE) AS gross
               FROM stored WHERE table_name = 'bucket_sales' GROUP BY ALL) k
        ON k.drop_date = r.drop_date AND k.trimmed_id = s.trimmed_id
),
daily_checks AS (
    SELECT *, null_order_ids + repeated_order_ids + orphan_transactions + missing_codes = 0 AS exported
    FROM (SELECT days.drop_date, count(f.drop_date) AS fact_rows, count(trimmed_id) AS used_rows,
                 count(f.drop_date) - count(cart_id) AS null_order_ids,
                 count(DISTINCT cart_id) FILTER (copies > 1) AS repeated_order_ids,
                 count(*) FILTER (orphan) AS orphan_transactions,
                 count(f.drop_date) - count(voucher_code) AS missing_codes
          FROM (SELECT DISTINCT drop_date FROM inbox_files) days
          LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY drop_date, cart_id) AS copies FROM daily_fact) f
              USING (drop_date)
          GROUP BY days.drop_date)
)
