SELECT store, within(lon, 180) AS lon, within(lat, 90) AS lat,
       coalesce(abs(lon) <= 180 AND abs(lat) <= 90, false) AS is_placed
FROM stores
