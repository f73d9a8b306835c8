-- uses: order_payments
SELECT payment_installments, count(*) AS transaction_count, sum(payment_value)::DECIMAL(18, 2) AS total_value,
       (round((100 * sum(payment_value))::BIGINT / count(*))::BIGINT * 0.01)::DECIMAL(18, 2) AS avg_value
FROM order_payments WHERE payment_type_code = 'credit_card' GROUP BY ALL
