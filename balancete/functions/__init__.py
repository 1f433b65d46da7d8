"""Column expressions used across the ETL; all run as native Spark expressions."""
