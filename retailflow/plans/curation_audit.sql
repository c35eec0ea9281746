-- What curation does with each order line, by entry date.
WITH s AS (
    SELECT sku_id, count(*) AS of_sku FROM menu_skus WHERE sku_id <> '' GROUP BY sku_id
),
c AS (
    SELECT trim(discount_code, ' ') AS code, count(*) AS of_code FROM promo_codes WHERE discount_code <> '' GROUP BY 1
),
l AS (
    SELECT CAST(created_at AS DATE) AS entry_date, coalesce(quantity * unit_price, 0) AS value, of_sku * of_code AS copies,
           CASE WHEN coalesce(order_id, '') = '' OR coalesce(l.sku_id, '') = '' OR coalesce(quantity, 0) = 0
                     OR coalesce(unit_price, 0) = 0 THEN 'missing_value'
                WHEN coalesce(discount_code, '') = '' THEN 'no_code'
                WHEN of_sku IS NULL THEN 'unknown_sku' WHEN of_code IS NULL THEN 'unknown_code' ELSE 'kept' END AS outcome
    FROM order_lines l LEFT JOIN s ON s.sku_id = l.sku_id LEFT JOIN c ON c.code = l.discount_code
)
SELECT entry_date, outcome, count(*) AS source_lines, CAST(sum(value) AS DOUBLE) AS source_value,
       CAST(sum(CASE WHEN outcome = 'kept' THEN copies ELSE 0 END) AS BIGINT) AS curated_lines,
       CAST(sum(CASE WHEN outcome = 'kept' THEN copies * value ELSE 0 END) AS DOUBLE) AS curated_value
FROM l GROUP BY entry_date, outcome
