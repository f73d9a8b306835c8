-- uses: qualified_leads
SELECT *, won_date IS NOT NULL AS is_closed, (won::DATE - first_contact_date)::INT AS days_to_close
FROM qualified_leads WHERE first_contact_date > '1900-01-01'
