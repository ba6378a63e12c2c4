"""Clean the raw feeds and load them into the star schema."""
