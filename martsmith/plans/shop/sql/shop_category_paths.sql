WITH RECURSIVE categories AS (SELECT * FROM shop_records WHERE source_table = 'categories'),
climb (id, above, met, names) AS (
    SELECT row_id, parent_category_id, [row_id], [category_name] FROM categories
    UNION ALL
    SELECT id, parent_category_id, [row_id] || met, [category_name] || names
    FROM climb JOIN categories ON row_id = above WHERE NOT list_contains(met, row_id)
)
SELECT row_id AS category_id, met[1] AS root_category_id, (len(met) - 1)::INT AS depth, names AS path_names,
       id IS NULL AS reaches_cycle
FROM categories LEFT JOIN (SELECT * FROM climb ANTI JOIN categories ON row_id = above) ON id = row_id
