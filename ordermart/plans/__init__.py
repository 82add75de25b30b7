"""Composed plans: staging models, facts, reports, checks and jobs."""
