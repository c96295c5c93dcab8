-- Coordinate issues of place and area rows without a bounding box.
WITH r AS (
  SELECT 'dim_place' AS table_name, place_id AS row_id, lat, lng FROM dim_place
  UNION ALL SELECT 'dim_area', area_id, lat, lng FROM dim_area)
SELECT table_name, row_id, lat, lng,
       CASE WHEN lat IS NULL OR lng IS NULL THEN 'null' WHEN isnan(lat) OR isnan(lng) THEN 'nan'
            WHEN NOT (lat BETWEEN -90 AND 90) OR NOT (lng BETWEEN -180 AND 180) THEN 'out_of_range' ELSE 'ok' END AS issue
FROM r
