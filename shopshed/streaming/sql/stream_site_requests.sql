SELECT * FROM $apply_site_requests
