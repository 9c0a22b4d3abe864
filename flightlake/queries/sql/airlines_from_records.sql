SELECT r['IATA_CODE'] AS iata_code, r['AIRLINE'] AS airline FROM records WHERE dataset = 'airlines'
