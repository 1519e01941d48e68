"""Forecasting, imputation and clustering models trained with Spark MLlib."""
