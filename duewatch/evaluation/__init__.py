"""Classifier evaluation metrics.

Metrics are computed from a DataFrame with ``overdue_flag`` and ``score`` rather than from a model,
and can be grouped by any columns, such as model, fold or sales channel.
"""
