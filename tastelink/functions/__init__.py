"""Column expressions for hashing, similarity measures, error metrics, text fields and vectors."""
