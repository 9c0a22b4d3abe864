SELECT 'airlines' AS table_name, upper(trim(iata_code, ' ')) AS iata_code,
       count(DISTINCT [trim(airline, ' ')]) AS row_count
FROM airlines WHERE length(trim(iata_code, ' ')) = 2
GROUP BY 2 HAVING row_count > 1
UNION ALL
SELECT 'airports', upper(trim(iata_code, ' ')), count(*)
FROM airports WHERE trim(iata_code, ' ') <> '' AND trim(latitude, ' ') <> '' AND trim(longitude, ' ') <> ''
GROUP BY 2 HAVING count(*) > 1
