"""Learned jobs on Spark ML: churn scoring, value forecast, recommendations, segments."""
