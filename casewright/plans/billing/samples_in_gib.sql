-- DuckDB divides decimals as floats, so hundredths of a GiB are worked out in whole numbers.
SELECT *, date_trunc('month', ts)::DATE AS billing_month,
    ((billable_bytes::HUGEINT * 100 + 536870912) // 1073741824 * 0.01)::DECIMAL(10, 2) AS size_gb,
    ((linked_bytes::HUGEINT * 100 + 536870912) // 1073741824 * 0.01)::DECIMAL(10, 2) AS linked_gb
FROM storage_stats
