"""Writers for job results and for tables persisted across runs."""
