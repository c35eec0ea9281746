-- Clean menu: non-empty keys, trimmed lower-case names and categories.
WITH skus AS (
    SELECT sku_id, trim(lower(item_name), ' ') AS item_name,
           trim(lower(category), ' ') AS category, price
    FROM menu_skus WHERE sku_id <> ''
)
SELECT sku_id, item_name, category, CAST(price AS DOUBLE) AS price FROM skus
