"""Export of workspace data for handover to a client or an archive."""
