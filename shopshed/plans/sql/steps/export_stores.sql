SELECT * FROM $load_stores
