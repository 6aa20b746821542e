-- uses: pos_sales_line, quarantine_pos_sales_line
-- Raw till rows = kept + quarantined + removed copies.
WITH r AS (SELECT count(*) AS raw_rows, count(DISTINCT (str_nbr, reg_nbr, trx_id, ln_nbr, trx_dt)) AS groups FROM pos_tlog),
c AS (SELECT count(*) AS clean_rows FROM pos_sales_line),
q AS (SELECT count(*) AS quarantined_rows FROM quarantine_pos_sales_line)
SELECT raw_rows::BIGINT AS raw_rows, clean_rows::BIGINT AS clean_rows, quarantined_rows::BIGINT AS quarantined_rows,
       (raw_rows - groups)::BIGINT AS duplicate_rows, raw_rows = clean_rows + quarantined_rows + raw_rows - groups AS balanced
FROM r, c, q
