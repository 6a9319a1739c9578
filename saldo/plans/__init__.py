"""The ledger's business rules, implemented as DataFrame transformations."""
