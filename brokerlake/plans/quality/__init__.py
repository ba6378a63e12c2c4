"""Data quality: validation rules for new investors, warehouse constraints, and feed audits."""
