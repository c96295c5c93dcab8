-- Mart rows with |robust z| above 3.5 per place and hour.
WITH {mart}
, med AS (SELECT place_id, base_hour, quantile_cont(population_nearby, 0.5) AS median FROM mart GROUP BY ALL)
, dev AS (SELECT m.*, med.median FROM mart m JOIN med USING (place_id, base_hour))
, mad AS (SELECT place_id, base_hour, quantile_cont(abs(population_nearby - median), 0.5) AS mad FROM dev GROUP BY ALL)
, scored AS (SELECT dev.*, mad.mad, 0.6745 * (population_nearby - median) / NULLIF(mad.mad, 0) AS robust_z
             FROM dev JOIN mad USING (place_id, base_hour))
SELECT place_id, place_name, base_date, base_hour, population_nearby, median, mad, robust_z
FROM scored WHERE abs(robust_z) > 3.5
