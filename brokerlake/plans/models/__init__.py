"""Predictive models trained on warehouse data. Each job saves an evaluation report on held-out data."""
