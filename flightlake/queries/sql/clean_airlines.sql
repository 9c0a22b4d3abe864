SELECT upper(trim(iata_code, ' ')) AS iata_code, min(trim(airline, ' ')) AS airline
FROM airlines
WHERE length(trim(iata_code, ' ')) = 2
GROUP BY 1
