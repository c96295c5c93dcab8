-- Mart rows with holiday, weather and nearby events filled.
WITH {mart}, wx AS (
  SELECT base_date, CAST(base_hour AS BIGINT) AS base_hour,
         min(lower(regexp_replace(weather, '^\s+|\s+$', '', 'g'))) AS weather, avg(temperature) AS temperature
  FROM weather_hourly GROUP BY ALL
), ev AS (
  SELECT event_name, lat AS elat, lng AS elng, unnest(generate_series(start_date, COALESCE(end_date, start_date), INTERVAL 1 DAY))::DATE AS base_date
  FROM dim_event
  WHERE COALESCE(end_date, start_date) >= start_date
    AND lat IS NOT NULL AND lng IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng)
    AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
), pev AS (
  SELECT pl.place_id, pl.place_name, ev.base_date, string_agg(DISTINCT ev.event_name, ', ' ORDER BY ev.event_name) AS event_name
  FROM (SELECT DISTINCT place_id, place_name, plat, plng FROM pu) pl JOIN ev ON 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(ev.elat - pl.plat) / 2), 2) + cos(radians(pl.plat)) * cos(radians(ev.elat)) * pow(sin(radians(ev.elng - pl.plng) / 2), 2)))) <= 500
  GROUP BY ALL
), enriched AS (
  SELECT m.*, h.base_date IS NOT NULL AS is_holiday, wx.weather, wx.temperature, pev.event_name
  FROM mart m
  LEFT JOIN (SELECT DISTINCT base_date FROM holidays) h ON h.base_date = m.base_date
  LEFT JOIN wx ON wx.base_date = m.base_date AND wx.base_hour = m.base_hour
  LEFT JOIN pev ON pev.place_id = m.place_id AND pev.place_name = m.place_name AND pev.base_date = m.base_date
)
SELECT place_id, place_name, base_date, base_hour, is_holiday, weather, temperature, event_name FROM enriched
