SELECT store_format, count(*) AS store_rows, listed.store_format IS NULL AS is_blank
FROM stores LEFT JOIN $refresh_format_list listed USING (store_format)
GROUP BY ALL
