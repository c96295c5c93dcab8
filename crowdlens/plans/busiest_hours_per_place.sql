-- Three busiest hours per place and weekday by mean index.
WITH {mart}
, means AS (SELECT place_id, day_of_week, base_hour, avg(popularity_index) AS avg_index
            FROM mart WHERE popularity_index IS NOT NULL GROUP BY ALL)
SELECT * FROM (
  SELECT place_id, day_of_week,
         CAST(row_number() OVER (PARTITION BY place_id, day_of_week ORDER BY avg_index DESC, base_hour) AS INTEGER) AS rank,
         base_hour, avg_index FROM means) WHERE rank <= 3
