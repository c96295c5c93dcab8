-- Mean index per place by weekday and hour with subtotals.
WITH {mart}
SELECT place_id,
       CASE WHEN grouping(day_of_week) = 0 AND grouping(base_hour) = 0 THEN 'day_hour'
            WHEN grouping(base_hour) = 0 THEN 'hour' WHEN grouping(day_of_week) = 0 THEN 'day' ELSE 'all' END AS level,
       day_of_week, base_hour, avg(popularity_index) AS avg_index, count(*) AS rows
FROM mart
GROUP BY GROUPING SETS ((place_id, day_of_week, base_hour), (place_id, base_hour), (place_id, day_of_week), (place_id))
