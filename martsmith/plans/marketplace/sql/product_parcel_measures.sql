-- uses: product_snapshots
SELECT product_id, complete AS dimensions_complete,
       CASE WHEN complete THEN sqrt(l * l + h * h + w * w) END AS diagonal_cm,
       CASE WHEN complete THEN pi() * ((w / 2) * (w / 2)) * l END AS tube_volume_cm3,
       CASE WHEN complete THEN floor(l * h * w / 1000)::BIGINT END AS whole_litres,
       CASE WHEN complete THEN ceil(weight / 1000)::BIGINT END AS billed_kg,
       CASE WHEN photos BETWEEN 0 AND 20 AND photos = floor(photos) THEN factorial(photos::INT)::BIGINT END AS photo_orderings
FROM (
    SELECT product_id, complete, measures[3] AS photos, measures[4] AS weight,
           measures[5] AS l, measures[6] AS h, measures[7] AS w
    FROM product_snapshots QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY product_id)
)
