-- Places with their point, the stored one or else that of their coordinates; pu has those with a usable point.
p AS (
  SELECT place_id, display_name AS place_name, updated_at, spot.lng AS plng, spot.lat AS plat
  FROM (SELECT *, COALESCE(geom, {'lng': lng, 'lat': lat}) AS spot FROM dim_place)
), pu AS (FROM p WHERE plng BETWEEN -180 AND 180 AND plat BETWEEN -90 AND 90)
