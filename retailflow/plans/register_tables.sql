-- Names registered by register_tables.
SELECT * FROM (VALUES ('skus', false), ('discounts', false), ('items', false), ('orders', false),
                      ('inventory', false), ('stores', false), ('low_inventory_view', true),
                      ('order_analytics_view', true)) AS t(table_name, is_view)
