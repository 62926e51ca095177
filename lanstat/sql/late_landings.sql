-- late_landings: see lanstat.queries.late_landings
WITH d AS (SELECT DISTINCT response_id, cube, fetched_at, landed_at FROM landed_responses)
SELECT cube, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, count(*) AS deliveries,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 24 * 3600000000) AS late,
       max((epoch_us(landed_at) - epoch_us(fetched_at)) / 3600000000.0) AS max_delay_hours
FROM d GROUP BY ALL
