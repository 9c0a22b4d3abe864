WITH records AS ${records_by_position}, flights AS ${flights_from_records}, airlines AS ${airlines_from_records}
SELECT * FROM ${airline_performance}
