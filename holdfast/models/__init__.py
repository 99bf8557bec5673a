"""Churn classifiers: training, tuning, calibration, persistence and scoring."""
