SELECT DISTINCT product_id, snapshot_date,
       coalesce(nullif(product_category_name, ''), 'UNKNOWN') AS category,
       CASE WHEN coalesce(product_category_name, '') = '' THEN 'UNKNOWN'
            WHEN product_category_name_english IS NOT NULL THEN product_category_name_english
            WHEN product_category_name = 'pc_gamer' THEN 'Gaming PC'
            WHEN product_category_name = 'portateis_cozinha_e_preparadores_de_alimentos'
                THEN 'Portable Kitchen & Food Preparers'
            ELSE product_category_name END AS english,
       [CASE WHEN isfinite(m) THEN m END
        FOR m IN [product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g,
                  product_length_cm, product_height_cm, product_width_cm]] AS measures,
       coalesce(measures[4] > 0 AND measures[5] > 0 AND measures[6] > 0 AND measures[7] > 0, false) AS complete
FROM mkt_products
