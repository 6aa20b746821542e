-- uses: pos_sales_line, online_sales_line
-- Lines that count as sales: Sale or Return, not test, both channels.
SELECT * FROM pos_sales_line WHERE line_type IN ('Sale', 'Return') AND NOT is_test_transaction
UNION ALL
SELECT * FROM online_sales_line WHERE line_type IN ('Sale', 'Return') AND NOT is_test_transaction
