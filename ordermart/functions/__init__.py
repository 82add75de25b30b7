"""Column expressions used across the models.  All are native Spark
expressions (no Python per row) except ``text.nfc_lower`` which needs
Unicode normalization and runs as an Arrow-batched pandas UDF."""
