SELECT * FROM $refresh_format_list
