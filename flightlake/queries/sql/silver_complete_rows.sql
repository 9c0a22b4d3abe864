SELECT * FROM ${bronze_to_silver} WHERE COLUMNS(*) IS NOT NULL
