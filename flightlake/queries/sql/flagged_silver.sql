SELECT * REPLACE (CASE cancelled WHEN 1 THEN true WHEN 0 THEN false END AS cancelled) FROM ${bronze_to_silver}
