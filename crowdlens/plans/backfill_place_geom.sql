-- Place master with missing points filled from lat/lng; existing points win.
SELECT place_id, display_name, lat, lng,
       CASE WHEN geom IS NOT NULL THEN geom
            WHEN lat IS NOT NULL AND lng IS NOT NULL THEN {'lng': lng, 'lat': lat}
       END AS geom,
       updated_at
FROM dim_place
