"""Jobs that sync the stored ledger with the feed. The source tables are never modified."""
