"""Classifier training, calibration, persistence, scoring and explainability."""
