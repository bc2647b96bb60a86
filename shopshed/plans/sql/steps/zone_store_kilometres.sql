SELECT *, round(distance_m / 1000, 3) AS distance_km FROM $zone_store_distance
