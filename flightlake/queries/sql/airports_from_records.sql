SELECT r['IATA_CODE'] AS iata_code, r['AIRPORT'] AS airport, r['CITY'] AS city, r['STATE'] AS state,
       r['COUNTRY'] AS country, r['LATITUDE'] AS latitude, r['LONGITUDE'] AS longitude
FROM records
WHERE dataset = 'airports'
