"""Spend, churn, usage, spam and recommendation models, and their feature engineering."""
