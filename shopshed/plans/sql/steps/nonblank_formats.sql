SELECT store, store_format FROM stores SEMI JOIN $refresh_format_list USING (store_format)
