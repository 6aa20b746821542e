-- uses: stock_rows
-- Ten fresh store-category pairs with the most out-of-stock days over the last four weeks.
SELECT store_name, category, count(*) FILTER (WHERE is_out_of_stock)::BIGINT AS out_of_stock_days,
       count(*) FILTER (WHERE is_out_of_stock)::DOUBLE / count(*) AS out_of_stock_rate
FROM stock_rows
WHERE is_last_4_completed_fiscal_weeks AND department IN ('Produce', 'Bakery', 'Meat and Seafood', 'Deli', 'Dairy and Eggs')
GROUP BY ALL ORDER BY out_of_stock_days DESC, store_name, category LIMIT 10
