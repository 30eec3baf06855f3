"""The warehouse: staging, clean and marts models, metrics, reconciliation and checks."""
