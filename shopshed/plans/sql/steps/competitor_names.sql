SELECT scenario_id, store FROM $admitted_nearby_stores UNION SELECT scenario_id, store FROM $linked_stores
