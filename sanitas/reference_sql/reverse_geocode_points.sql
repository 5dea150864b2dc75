WITH probes AS (
  SELECT DISTINCT latitude, longitude FROM food_inspections
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), dist AS (
  SELECT q.latitude, q.longitude, p.point_id, p.address, p.city, p.state, p.zip,
         2 * 6371008.8 * asin(sqrt(least(1.0,
           pow(sin(radians(p.latitude - q.latitude) / 2), 2)
           + cos(radians(q.latitude)) * cos(radians(p.latitude)) * pow(sin(radians(p.longitude - q.longitude) / 2), 2))))
           AS distance_m
  FROM probes q, address_points p
  WHERE abs(p.latitude - q.latitude) < 0.01 AND abs(p.longitude - q.longitude) < 0.02
), best AS (
  SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY distance_m, point_id) AS rn
  FROM dist WHERE distance_m <= 5.0
)
SELECT q.latitude, q.longitude, b.point_id, b.address, b.city, b.state, b.zip, b.distance_m
FROM probes q LEFT JOIN best b ON b.rn = 1 AND b.latitude = q.latitude AND b.longitude = q.longitude
