-- uses: exported_products
SELECT * EXCLUDE (record_no) FROM exported_products
