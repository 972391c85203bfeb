-- The backlog's customers, with the number of rows of each code and whether this is the last.
SELECT integers[1] AS "index", texts[2] AS customer_code, texts[3] AS customer_name,
    texts[4] AS customer_address, decimals[5] AS accounts_receivable,
    texts[6] AS tax_identification_number, texts[7] AS phone_number, texts[8] AS cellphone_number,
    texts[9] AS is_internal_entity,
    count(*) OVER same_code AS _versions,
    row_number() OVER (same_code ORDER BY run_at DESC, sheet_id DESC, row_no DESC) = 1 AS _is_last
FROM accepted_rows
WHERE report = 'dim_customer'
WINDOW same_code AS (PARTITION BY texts[2])
