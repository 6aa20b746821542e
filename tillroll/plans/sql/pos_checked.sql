-- uses: fx_rate_daily
-- One line per till row that is no later copy, with its rate and the first fault found.
WITH first_copy AS (
  SELECT min((_source_file, _row_number)) AS place
  FROM pos_tlog GROUP BY str_nbr, reg_nbr, trx_id, ln_nbr, trx_dt
), line AS (
  SELECT p.*,
         regexp_extract(trim(str_nbr), '^0*(.+)$', 1) AS store,
         regexp_extract(trim(itm_id), '^0*(.+)$', 1) AS item,
         regexp_extract(trim(trx_id), '^0*(.+)$', 1) AS receipt,
         upper(trim(crncy_cd)) AS currency_code,
         CASE WHEN length(trim(trx_dt)) = 8 AND trim(trx_dt) NOT SIMILAR TO '.*[^0-9].*'
              THEN CAST(try_strptime(trim(trx_dt), '%Y%m%d') AS DATE) END AS sales_date,
         try_cast(trim(qty) AS DECIMAL(12,3)) AS quantity,
         CASE trim(trx_typ) WHEN 'S' THEN 1 WHEN 'V' THEN 1 WHEN 'R' THEN -1 END AS direction
  FROM pos_tlog p WHERE (_source_file, _row_number) IN (SELECT place FROM first_copy)
)
SELECT line.*, f.rate_to_usd AS fx_rate_to_usd,
       coalesce(
         CASE WHEN coalesce(store, '') IN ('', '0') THEN 'missing store number' END,
         CASE WHEN sales_date IS NULL THEN concat('invalid transaction date: ', trx_dt) END,
         CASE WHEN direction IS NULL THEN 'unknown transaction type' END,
         CASE WHEN coalesce(item, '') IN ('', '0') THEN 'missing item id' END,
         CASE WHEN quantity IS NULL OR quantity NOT BETWEEN -500 AND 500 THEN concat('implausible quantity: ', qty) END,
         CASE WHEN f.rate_to_usd IS NULL THEN concat('no FX rate for ', currency_code) END) AS failure_reason
FROM line LEFT JOIN fx_rate_daily f ON f.from_currency = line.currency_code AND f.rate_date = line.sales_date
