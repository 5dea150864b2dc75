WITH fwd AS (
  SELECT * FROM geocoder_responses WHERE request_kind = 'geocode'
), chosen AS (
  SELECT query_address, response_json,
         row_number() OVER (PARTITION BY query_address ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM fwd WHERE status = 'OK'
), counts AS (
  SELECT query_address, CAST(count(*) AS BIGINT) AS n_responses FROM fwd GROUP BY query_address
)
SELECT c.query_address, c.n_responses,
       CAST(json_extract(ch.response_json, '$.results[0].geometry.location.lat') AS DOUBLE) AS latitude,
       CAST(json_extract(ch.response_json, '$.results[0].geometry.location.lng') AS DOUBLE) AS longitude,
       json_extract_string(ch.response_json, '$.results[0].geometry.location_type') AS location_type
FROM counts c LEFT JOIN chosen ch ON ch.rn = 1 AND ch.query_address IS NOT DISTINCT FROM c.query_address
