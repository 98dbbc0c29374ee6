SELECT zip_code_prefix, avg(latitude) AS latitude, avg(longitude) AS longitude,
       min(city) AS city, min(state) AS state,
       CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_points
FROM (
  SELECT zip_code_prefix, latitude, longitude, count(*) AS n, min(city) AS city,
         min(state) AS state
  FROM stg_geolocation
  GROUP BY zip_code_prefix, latitude, longitude
) points
GROUP BY zip_code_prefix
