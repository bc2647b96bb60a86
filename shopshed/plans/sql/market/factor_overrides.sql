SELECT store, s.factor AS default_factor, count(*) AS scenario_count,
       count(*) FILTER (f.factor IS DISTINCT FROM s.factor) AS override_count,
       min(f.factor) AS min_factor, median(f.factor) AS median_factor, max(f.factor) AS max_factor
FROM $settled_factors f JOIN $load_stores s USING (store)
GROUP BY store, s.factor
