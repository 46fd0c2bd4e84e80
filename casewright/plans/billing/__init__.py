"""Monthly billing: the workspace registry, usage metering and the usage ledger."""
