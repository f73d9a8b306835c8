-- uses: order_payments
SELECT payment_type_code, count(*) AS transaction_count, count(DISTINCT order_id) AS order_count,
       sum(payment_value)::DECIMAL(18, 2) AS total_amount,
       round(10 * sum(payment_installments) / count(*)) / 10 AS avg_installments,
       (round((100 * sum(payment_value))::BIGINT / count(*))::BIGINT * 0.01)::DECIMAL(18, 2) AS avg_transaction_value
FROM order_payments GROUP BY ALL
