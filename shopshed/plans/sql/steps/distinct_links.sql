SELECT DISTINCT * FROM $complete_links
