FROM (${translation_charges})
WHERE date_trunc('month', created_on) = '2024-06-01'
