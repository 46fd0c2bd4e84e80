"""Search-term reports."""
