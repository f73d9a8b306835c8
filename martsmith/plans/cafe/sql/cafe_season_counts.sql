-- uses: cafe_clean
SELECT season, count(*) AS transaction_count FROM cafe_clean GROUP BY ALL
