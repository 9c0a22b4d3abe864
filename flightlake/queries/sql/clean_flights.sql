SELECT * EXCLUDE (kept, invalid_code) FROM ${typed_flights} WHERE kept
