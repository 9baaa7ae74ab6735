, f AS (
  SELECT * FROM (VALUES ('published', 3.60, 3.02, 0.32), ('meter', 3.00, 2.50, 0.50))
         AS t(formula, base, per_mile, per_minute)
)
SELECT f.formula, CAST(f.base AS DOUBLE) AS base, CAST(f.per_mile AS DOUBLE) AS per_mile,
       CAST(f.per_minute AS DOUBLE) AS per_minute,
       sqrt(avg(power(c.fare_amount - (f.base + f.per_mile * c.trip_distance + f.per_minute * c.trip_duration_mins), 2))) AS rmse,
       avg(abs(c.fare_amount - (f.base + f.per_mile * c.trip_distance + f.per_minute * c.trip_duration_mins))) AS mae,
       1 - avg(power(c.fare_amount - (f.base + f.per_mile * c.trip_distance + f.per_minute * c.trip_duration_mins), 2))
           / var_pop(c.fare_amount) AS r2
FROM c, f GROUP BY f.formula, f.base, f.per_mile, f.per_minute
