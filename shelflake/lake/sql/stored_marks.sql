-- The high-water mark of both layers, with the default for a layer that never ran.
SELECT layer, coalesce(last_date, DATE '1970-01-01') AS last_date
FROM (VALUES ('silver'), ('gold')) AS layers (layer)
LEFT JOIN layer_marks USING (layer)
