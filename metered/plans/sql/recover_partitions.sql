SELECT DISTINCT 'hour_of_day=' || CAST(hour_of_day AS VARCHAR) AS "partition" FROM c
