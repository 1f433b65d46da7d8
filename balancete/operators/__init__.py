"""DataFrame-to-DataFrame steps: ledger cleaning, registry, listings and reports."""
