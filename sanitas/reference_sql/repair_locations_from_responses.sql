WITH fwd AS (
  SELECT * FROM geocoder_responses WHERE request_kind = 'geocode'
), fchosen AS (
  SELECT query_address, response_json,
         row_number() OVER (PARTITION BY query_address ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM fwd WHERE status = 'OK'
), fcounts AS (
  SELECT query_address, CAST(count(*) AS BIGINT) AS n_responses FROM fwd GROUP BY query_address
),
forward_answers AS (
SELECT c.query_address, c.n_responses,
       CAST(json_extract(ch.response_json, '$.results[0].geometry.location.lat') AS DOUBLE) AS latitude,
       CAST(json_extract(ch.response_json, '$.results[0].geometry.location.lng') AS DOUBLE) AS longitude,
       json_extract_string(ch.response_json, '$.results[0].geometry.location_type') AS location_type
FROM fcounts c LEFT JOIN fchosen ch ON ch.rn = 1 AND ch.query_address IS NOT DISTINCT FROM c.query_address
),
rev AS (
  SELECT * FROM geocoder_responses WHERE request_kind = 'reverse_geocode'
), rpoints AS (
  SELECT DISTINCT query_latitude, query_longitude FROM rev
), rchosen AS (
  SELECT query_latitude, query_longitude,
         json_transform(response_json,
           '{"results": [{"address_components": [{"short_name": "VARCHAR", "types": ["VARCHAR"]}]}]}') AS body,
         row_number() OVER (PARTITION BY query_latitude, query_longitude ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM rev WHERE status = 'OK'
), comps AS (
  SELECT query_latitude, query_longitude, body.results[1].address_components AS c FROM rchosen WHERE rn = 1
), parts AS (
  SELECT query_latitude, query_longitude,
    list_filter(c, lambda x: list_contains(x.types, 'street_number'))[1].short_name AS num,
    list_filter(c, lambda x: list_contains(x.types, 'route'))[1].short_name AS route,
    list_filter(c, lambda x: list_contains(x.types, 'locality'))[1].short_name AS city,
    list_filter(c, lambda x: list_contains(x.types, 'administrative_area_level_1'))[1].short_name AS state,
    list_filter(c, lambda x: list_contains(x.types, 'postal_code'))[1].short_name AS zip
  FROM comps
),
reverse_answers AS (
SELECT p.query_latitude, p.query_longitude,
  CASE WHEN r.num IS NULL AND r.route IS NULL THEN NULL
       ELSE trim(concat_ws(' ', r.num, r.route)) END AS address,
  r.city, r.state, r.zip
FROM rpoints p LEFT JOIN parts r
  ON r.query_latitude IS NOT DISTINCT FROM p.query_latitude AND r.query_longitude IS NOT DISTINCT FROM p.query_longitude
),
lic AS (
  SELECT inspection_id, dba_name, aka_name, license_no, facility_type, address, city, state, zip, latitude, longitude,
         CASE WHEN (latitude IS NULL OR longitude IS NULL) AND address IS NOT NULL AND city IS NOT NULL
                   AND state IS NOT NULL
              THEN address || ' ' || city || ' ' || state || ' ' || coalesce(zip, '0') END AS q
  FROM food_inspections
), filled AS (
  SELECT l.inspection_id, l.dba_name, l.aka_name, l.license_no, l.facility_type, l.address, l.city, l.state, l.zip,
         coalesce(l.latitude, f.latitude) AS latitude, coalesce(l.longitude, f.longitude) AS longitude
  FROM lic l LEFT JOIN forward_answers f ON f.query_address = l.q
)
SELECT x.inspection_id, x.dba_name, x.aka_name, x.license_no, x.facility_type, x.address,
       CASE WHEN x.latitude IS NOT NULL AND x.longitude IS NOT NULL THEN coalesce(x.city, r.city) ELSE x.city END AS city,
       x.state,
       CASE WHEN x.latitude IS NOT NULL AND x.longitude IS NOT NULL THEN coalesce(x.zip, r.zip) ELSE x.zip END AS zip,
       x.latitude, x.longitude
FROM filled x LEFT JOIN reverse_answers r ON r.query_latitude = x.latitude AND r.query_longitude = x.longitude
