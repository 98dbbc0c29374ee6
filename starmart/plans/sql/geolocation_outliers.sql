WITH medians AS (
  SELECT zip_code_prefix, median(latitude) AS median_latitude,
         median(longitude) AS median_longitude
  FROM stg_geolocation
  GROUP BY 1
),
points AS (
  SELECT zip_code_prefix, latitude, longitude, city, state, count(*) AS n_rows
  FROM stg_geolocation
  GROUP BY 1, 2, 3, 4, 5
),
placed AS (
  SELECT p.*, m.median_latitude, m.median_longitude,
         2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin(radians(m.median_latitude - p.latitude) / 2), 2) +
           cos(radians(p.latitude)) * cos(radians(m.median_latitude)) *
           pow(sin(radians(m.median_longitude - p.longitude) / 2), 2)))) AS distance_km
  FROM points p
  JOIN medians m ON p.zip_code_prefix = m.zip_code_prefix
)
SELECT * FROM placed WHERE distance_km > 100
