-- Every record with its acceptable values by column name, and why it is refused, if it is.
WITH cells AS (
    SELECT *, json_extract_string(object, '$."' || json_key || '"') AS text
    FROM raw_records JOIN feed_columns USING (feed)
), trimmed AS (
    SELECT *, CASE WHEN kind = 'text' THEN text ELSE nullif(trim(text, ' '), '') END AS value,
           try_cast(trim(text, ' ') AS DECIMAL(38, 10)) AS number
    FROM cells
), offences AS (
    SELECT *, CASE
        WHEN kind = 'text' THEN CASE WHEN length(value) > max_length THEN 'too_long' END
        WHEN value IS NULL THEN NULL
        WHEN number IS NULL
            OR (kind = 'decimal' AND try_cast(number AS DECIMAL(18, 0)) IS NULL)
            OR (kind = 'int' AND try_cast(number AS INT) IS NULL)
            OR (kind = 'bigint' AND try_cast(number AS BIGINT) IS NULL)
            OR (kind <> 'decimal' AND number <> floor(number)) THEN 'bad_number'
    END AS offence
    FROM trimmed
)
SELECT feed, file_path, line_no, landed_at, raw,
       CASE WHEN object IS NULL THEN 'not_one_object' ELSE arg_min(offence, column_no) END
           AS reason,
       arg_min(name, column_no) FILTER (offence IS NOT NULL) AS column_name,
       map_from_entries(list((name, value)) FILTER (offence IS NULL)) AS texts,
       map_from_entries(list((name, number)) FILTER (offence IS NULL)) AS numbers
FROM offences
GROUP BY feed, file_path, line_no, landed_at, raw, object
