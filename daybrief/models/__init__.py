"""Predictive and scoring models for retention, churn, likes and counterfactual baselines."""
