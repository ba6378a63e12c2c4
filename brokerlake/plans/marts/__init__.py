"""Data marts for team managers, the CEO, accounting and the CFO."""
