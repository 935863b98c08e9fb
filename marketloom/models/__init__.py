"""Fitted models: buyer clusters, freight cost, review sentiment and robust zip centres."""
