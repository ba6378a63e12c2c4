"""Reports that supplement the marts: sales force, investor and firm-level reports, and dashboard estimates."""
