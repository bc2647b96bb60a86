SELECT scenario_id, zone_id, store, zone_pos, store_pos,
       z.distance_m AS zone_distance_m, s.distance_m AS store_distance_m, factor,
       EXISTS (SELECT 1 FROM store_zones l WHERE l.store = s.store AND l.zone_id = z.zone_id)::INT AS covered
FROM $trade_zones z JOIN $factor_sheet s USING (scenario_id)
