-- uses:
-- Per trimmed card, the row of the latest extract (date in the file name), then the highest row number.
SELECT *, NULLIF(trim(card_nbr), '') AS card,
       CASE WHEN regexp_full_match(trim(dob), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(dob), '%Y-%m-%d')::DATE END AS dob_date
FROM crm_members
WHERE NULLIF(trim(card_nbr), '') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY NULLIF(trim(card_nbr), '')
                           ORDER BY try_strptime(regexp_extract(_source_file, '([0-9]{8})\.csv$', 1), '%Y%m%d') DESC NULLS LAST,
                                    _row_number DESC, _ingested_at DESC) = 1
