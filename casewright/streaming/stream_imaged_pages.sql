SELECT workspace_id, billing_month AS usage_month, doc_count, page_count
FROM (${imaged_by_month})
