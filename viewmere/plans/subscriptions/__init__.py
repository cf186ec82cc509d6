"""Jobs over the billing ledger."""
