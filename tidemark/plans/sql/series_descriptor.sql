-- One clean descriptor per price file.
SELECT DISTINCT file_id, upper(trim(symbol)) AS symbol, "range" FROM chart_descriptors
