SELECT DISTINCT store_format FROM stores WHERE regexp_matches(store_format, '[^\t-\r\x{85}\p{Z}]')
