-- Streaming gives the same catalog as batch merges.
-- uses: product_catalog_upsert
SELECT * FROM product_catalog_upsert
