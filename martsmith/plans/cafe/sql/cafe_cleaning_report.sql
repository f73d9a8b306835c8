-- uses: cafe_clean
SELECT unnest(['transaction_id', 'item', 'quantity', 'price_per_unit', 'total_spent', 'payment_method',
               'sale_location', 'transaction_date', 'season']) AS column_name,
       unnest(['string', 'string', 'bigint', 'double', 'double', 'string', 'string', 'date', 'string']) AS data_type,
       (SELECT count(*) FROM cafe_transactions) AS rows_read, count(*) AS rows_kept,
       count(*) - unnest([count(transaction_id), count(item), count(quantity), count(price_per_unit), count(total_spent),
                          count(payment_method), count(sale_location), count(transaction_date), count(season)])
           AS remaining_nulls
FROM cafe_clean
