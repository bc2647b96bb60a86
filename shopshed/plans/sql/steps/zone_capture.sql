SELECT scenario_id, zone_id, store, round(sum(capture), 2) AS capture FROM $saved_split GROUP BY ALL
