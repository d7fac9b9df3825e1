"""Lightweight models for imputation and forecasting.

Each model trains on aggregated counts. Spark first reduces the reports to distinct feature values
with weights, so fitting time is largely independent of the number of reports.
"""
