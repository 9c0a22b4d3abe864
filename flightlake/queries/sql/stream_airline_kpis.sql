WITH flights AS ${streamed_flights} SELECT * FROM ${airline_performance}
