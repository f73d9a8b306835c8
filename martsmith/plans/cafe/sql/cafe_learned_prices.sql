-- uses: typed_transactions
WITH items AS (
    SELECT item, first(price ORDER BY sales DESC, price) AS usual_price, sum(sales)::BIGINT AS row_count,
           max(sales) / sum(sales) AS support, 100 * sum(sales) >= sum(sum(sales)) OVER () AS regular
    FROM (SELECT item, price, count(*) AS sales FROM typed_transactions WHERE item IS NOT NULL AND price > 0 GROUP BY ALL)
    GROUP BY item
)
SELECT * EXCLUDE (regular),
       regular AND NOT EXISTS (FROM items o WHERE o.regular AND o.usual_price = i.usual_price AND o.item != i.item)
           AS identifies_item
FROM items i
