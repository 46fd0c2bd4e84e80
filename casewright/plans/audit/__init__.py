"""Jobs and queries for audit log analysis."""
