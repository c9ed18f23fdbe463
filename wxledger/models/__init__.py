"""Spark ML models trained on the observation tables.

Features are built with window functions over the current table (partitioned by
station, at most one row per day), and the models are Spark ML estimators whose
training aggregates run distributed; nothing is collected to the driver.
"""
