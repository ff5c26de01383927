"""Fraud, churn, sentiment and category models that train on historical data and score newer records."""
