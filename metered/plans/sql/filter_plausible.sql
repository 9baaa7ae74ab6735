SELECT * FROM d
WHERE trip_duration_mins > 0 AND trip_duration_mins < 180 AND speed_mph < 100
