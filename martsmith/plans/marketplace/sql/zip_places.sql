-- uses: dim_location_load
SELECT zip_code_prefix AS zip, city, state FROM dim_location_load WHERE represents_zip
