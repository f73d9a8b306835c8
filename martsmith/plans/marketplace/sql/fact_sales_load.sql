-- uses: sold_products, zip_places
SELECT order_id, order_item_id, strftime(purchased, '%Y%m%d')::INT AS purchase_date_key,
       customer_id AS order_customer_id, customer_unique_id, seller_id, product_id, product_from_date,
       coalesce(origin.zip, 0) AS origin_zip, coalesce(destination.zip, 0) AS destination_zip, price, freight_value
FROM sold_products
LEFT JOIN zip_places origin ON origin.zip = seller_zip_code_prefix
LEFT JOIN zip_places destination ON destination.zip = customer_zip_code_prefix
