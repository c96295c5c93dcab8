-- Top 10 places per date and hour by nearby population, ties kept.
WITH {mart}
SELECT * FROM (
  SELECT base_date, base_hour, place_id, place_name, population_nearby, popularity_index,
         CAST(rank() OVER (PARTITION BY base_date, base_hour ORDER BY population_nearby DESC) AS INTEGER) AS rank
  FROM mart) WHERE rank <= 10
