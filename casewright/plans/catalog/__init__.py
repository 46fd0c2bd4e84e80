"""The management catalog of clients, matters and workspaces."""
