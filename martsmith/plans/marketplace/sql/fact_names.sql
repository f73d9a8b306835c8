SELECT unnest(['fact_sales', 'fact_fulfillment', 'fact_payments', 'fact_reviews', 'fact_leads']) AS table_name
