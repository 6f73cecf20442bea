SELECT trimmed_id AS transaction_id,
       count(*) FILTER (is_sale) AS sale_rows, count(*) FILTER (NOT is_sale) AS basket_rows,
       count(DISTINCT spelling) FILTER (is_sale) AS sale_spellings,
       count(DISTINCT spelling) FILTER (NOT is_sale) AS basket_spellings,
       sale_rows > 0 AND basket_spellings > 1 AS multiplies_rows,
       ifnull(bool_and(spelling <> trimmed_id) FILTER (is_sale), false) AS only_padded_in_sales
FROM (SELECT trimmed_id, transaction_id AS spelling, true AS is_sale FROM sales
      UNION ALL SELECT trimmed_id, transaction_id, false FROM basket_lines)
GROUP BY trimmed_id HAVING bool_or(spelling <> trimmed_id)
