-- uses: confusion_matrix
WITH classes AS (
    SELECT model, class,
           sum(case_count) FILTER (actual = class AND predicted = class) AS correct,
           sum(case_count) FILTER (actual = class)::BIGINT AS support,
           coalesce(correct / nullif(sum(case_count) FILTER (predicted = class), 0), 0) AS p,
           coalesce(correct / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM confusion_matrix, (VALUES (0), (1)) AS labels (class)
    GROUP BY model, class)
SELECT model, class::VARCHAR AS line, p AS precision, r AS recall, f1, support FROM classes
UNION ALL
SELECT model, 'accuracy', NULL, NULL, sum(correct) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model
UNION ALL
SELECT model, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model
