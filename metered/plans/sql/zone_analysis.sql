, top AS (
  SELECT 'top_zones' AS report,
         CAST(row_number() OVER (ORDER BY count(*) DESC, zone, borough) AS INTEGER) AS rank,
         zone AS "Zone", borough AS "Borough", count(*) AS "count"
  FROM cz GROUP BY zone, borough
),
b AS (
  SELECT 'boroughs' AS report,
         CAST(row_number() OVER (ORDER BY count(*) DESC, borough) AS INTEGER) AS rank,
         CAST(NULL AS VARCHAR) AS "Zone", borough AS "Borough", count(*) AS "count"
  FROM cz GROUP BY borough
)
SELECT * FROM top WHERE rank <= 10
UNION ALL
SELECT * FROM b
