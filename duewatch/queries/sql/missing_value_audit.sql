WITH cells AS (
    SELECT 'financial_tracking' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM financial_tracking)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sales_transactions', *
    FROM (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM sales_transactions)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*))))
SELECT table_name, column_name,
       count(*) AS row_count,
       count(*) FILTER (cell.text IS NULL) AS null_count,
       count(*) FILTER (cell.kind = 'DOUBLE' AND cell.text LIKE '%nan') AS nan_count,
       count(*) FILTER (regexp_full_match(cell.text, ' *')) AS blank_count,
       count(DISTINCT CASE WHEN cell.kind <> 'DOUBLE' THEN cell.text
                           WHEN cell.text = '-0.0' THEN '0.0'
                           WHEN cell.text NOT LIKE '%nan' THEN cell.text END) AS distinct_count
FROM cells
GROUP BY ALL
