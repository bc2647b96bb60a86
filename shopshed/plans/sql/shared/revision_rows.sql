SELECT DISTINCT revision_id, block_id, zone_id, city, within(lon, 180) AS lon, within(lat, 90) AS lat,
       finite(spend) AS spend, retired, revised_at,
       date_trunc('month', make_timestamp(epoch_us(revised_at)))::DATE AS month_start
FROM block_revisions
