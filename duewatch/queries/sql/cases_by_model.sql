SELECT case_id, fold, channel, overdue_flag,
       unnest(['subsampled', 'balanced', 'stacked']) AS model,
       unnest([subsampled, balanced, stacked]) AS score
FROM past_predictions
