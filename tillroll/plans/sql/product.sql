-- uses:
-- One product per item number: US01 row first, then the newest; hierarchy decoded.
WITH rows AS (
  SELECT NULLIF(ltrim(trim(matnr), '0'), '') AS product_id, trim(vkorg) AS org, maktx, matkl, brand_nm, meins, status,
         _ingested_at, _row_number
  FROM product_master
), chosen AS (
  SELECT * FROM rows WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY CASE WHEN org = 'US01' THEN 0 ELSE 1 END,
                                                          _ingested_at DESC, _row_number DESC) = 1
), merch AS (
  SELECT trim(matkl) AS k, dept_nm, cat_nm, subcat_nm FROM merch_hierarchy
  QUALIFY row_number() OVER (PARTITION BY trim(matkl) ORDER BY _ingested_at DESC, _row_number DESC) = 1
)
SELECT product_id,
       CASE WHEN org = 'US01' THEN maktx
            ELSE list_aggregate(list_transform(string_split(lower(maktx), ' '), lambda w: upper(w[1]) || w[2:]), 'string_agg', ' ')
       END AS product_name,
       brand_nm AS brand, m.dept_nm AS department, m.cat_nm AS category, m.subcat_nm AS subcategory,
       CASE upper(trim(meins)) WHEN 'EA' THEN 'Each' WHEN 'KG' THEN 'Kilogram' END AS unit_of_measure,
       CASE upper(trim(status)) WHEN 'A' THEN 'Active' WHEN 'D' THEN 'Discontinued' END AS product_status,
       c.matkl AS material_group_code, org AS source_sales_org
FROM chosen c LEFT JOIN merch m ON m.k = trim(c.matkl)
