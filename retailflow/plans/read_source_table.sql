-- The catalogued order lines, read in full.
SELECT * FROM order_lines
