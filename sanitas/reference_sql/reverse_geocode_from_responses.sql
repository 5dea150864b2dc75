WITH rev AS (
  SELECT * FROM geocoder_responses WHERE request_kind = 'reverse_geocode'
), points AS (
  SELECT DISTINCT query_latitude, query_longitude FROM rev
), chosen AS (
  SELECT query_latitude, query_longitude,
         json_transform(response_json,
           '{"results": [{"address_components": [{"short_name": "VARCHAR", "types": ["VARCHAR"]}]}]}') AS body,
         row_number() OVER (PARTITION BY query_latitude, query_longitude ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM rev WHERE status = 'OK'
), comps AS (
  SELECT query_latitude, query_longitude, body.results[1].address_components AS c FROM chosen WHERE rn = 1
), parts AS (
  SELECT query_latitude, query_longitude,
    list_filter(c, lambda x: list_contains(x.types, 'street_number'))[1].short_name AS num,
    list_filter(c, lambda x: list_contains(x.types, 'route'))[1].short_name AS route,
    list_filter(c, lambda x: list_contains(x.types, 'locality'))[1].short_name AS city,
    list_filter(c, lambda x: list_contains(x.types, 'administrative_area_level_1'))[1].short_name AS state,
    list_filter(c, lambda x: list_contains(x.types, 'postal_code'))[1].short_name AS zip
  FROM comps
)
SELECT p.query_latitude, p.query_longitude,
  CASE WHEN r.num IS NULL AND r.route IS NULL THEN NULL
       ELSE trim(concat_ws(' ', r.num, r.route)) END AS address,
  r.city, r.state, r.zip
FROM points p LEFT JOIN parts r
  ON r.query_latitude IS NOT DISTINCT FROM p.query_latitude AND r.query_longitude IS NOT DISTINCT FROM p.query_longitude
