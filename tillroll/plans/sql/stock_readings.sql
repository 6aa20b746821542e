-- uses:
-- The latest reading per day, store and product; negatives clamped and flagged.
WITH r AS (
  SELECT CASE WHEN regexp_full_match(trim(snap_dt), '[0-9]{8}') THEN try_strptime(trim(snap_dt), '%Y%m%d')::DATE END AS snapshot_date,
         NULLIF(ltrim(trim(str_nbr), '0'), '') AS store_id, NULLIF(ltrim(trim(itm_id), '0'), '') AS product_id,
         try_cast(trim(oh_qty) AS DECIMAL(12,3)) AS oh, try_cast(trim(on_ord_qty) AS DECIMAL(12,3)) AS on_order_units,
         _ingested_at, _row_number, _source_file
  FROM inv_snapshots
)
SELECT snapshot_date, store_id, product_id,
       CASE WHEN oh IS NOT NULL THEN greatest(oh, 0) END::DECIMAL(12,3) AS on_hand_units,
       on_order_units, coalesce(oh < 0, false) AS had_negative_stock, _ingested_at, _row_number, _source_file
FROM r WHERE snapshot_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_date, store_id, product_id
                           ORDER BY _ingested_at DESC, _row_number DESC, _source_file DESC) = 1
