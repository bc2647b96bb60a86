SELECT * FROM $competitor_stores
