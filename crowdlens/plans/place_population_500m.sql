-- People within 500 m of each place, by date and hour.
WITH {nearby}
SELECT place_id, place_name, base_date, base_hour, population_500m FROM nearby
