-- The ten record fields, with the salary as three columns.
country, category, keyword, job_title, company_name, location,
min_amount, max_amount, currency, job_url, posted_date, description
