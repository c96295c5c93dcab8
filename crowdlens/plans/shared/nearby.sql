-- People within 500 m of each place and hour. Points are paired once, then joined with the hours.
spots AS (
  SELECT plng, plat, flng, flat
  FROM (SELECT DISTINCT plng, plat FROM pu), (SELECT DISTINCT flng, flat FROM f)
  WHERE 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(flat - plat) / 2), 2)
        + cos(radians(plat)) * cos(radians(flat)) * pow(sin(radians(flng - plng) / 2), 2)))) <= 500
), nearby AS (
  SELECT place_id, place_name, base_date, base_hour::BIGINT AS base_hour, sum(pop)::BIGINT AS population_500m
  FROM pu JOIN spots USING (plng, plat) JOIN f USING (flng, flat)
  GROUP BY ALL
)
