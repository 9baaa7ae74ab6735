SELECT DISTINCT borough AS "Borough" FROM zone_lookup
