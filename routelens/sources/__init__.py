"""Readers: typed table reads, the JDBC range scan and raw log-line parsing."""
