"""Business rules implemented as DataFrame transformations that process all workspaces at once."""
