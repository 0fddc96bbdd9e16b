SELECT store_key, store_id, store.name, city, province.name AS province_name
FROM store
JOIN store_keys USING (store_id)
LEFT JOIN addresses USING (address_id)
LEFT JOIN province USING (province_id)
UNION ALL BY NAME
SELECT -1 AS store_key, 'Online (no store)' AS name
