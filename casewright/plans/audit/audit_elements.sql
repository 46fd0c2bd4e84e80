WITH payloads AS (SELECT DISTINCT details FROM audit_records)
FROM (${xml_elements})
