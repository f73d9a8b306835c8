-- uses: product_snapshots
SELECT product_id, category AS product_category_name, english AS product_category_name_english,
       measures[1] AS product_name_length, measures[2] AS product_description_length,
       measures[3] AS product_photos_qty, measures[4] AS product_weight_g, measures[5] AS product_length_cm,
       measures[6] AS product_height_cm, measures[7] AS product_width_cm,
       CASE row_number() OVER history WHEN 1 THEN DATE '2016-01-01' ELSE snapshot_date END AS effective_from_date,
       lead(snapshot_date) OVER history - 1 AS effective_to_date,
       lead(snapshot_date) OVER history IS NULL AS is_current, complete AS dimensions_complete
FROM (
    SELECT * FROM product_snapshots WHERE product_id != 'UNKNOWN'
    QUALIFY lag({category: category, english: english, measures: measures})
                OVER (PARTITION BY product_id ORDER BY snapshot_date)
            IS DISTINCT FROM {category: category, english: english, measures: measures}
)
WINDOW history AS (PARTITION BY product_id ORDER BY snapshot_date)
