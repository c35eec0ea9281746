-- Clean promotion codes: non-empty codes, trimmed, amount renamed.
WITH discounts AS (
    SELECT trim(discount_code, ' ') AS discount_code, discount_amount AS line_discount_amount
    FROM promo_codes WHERE discount_code <> ''
)
SELECT discount_code, CAST(line_discount_amount AS DOUBLE) AS line_discount_amount FROM discounts
