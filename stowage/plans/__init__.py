"""End-to-end jobs, report tables and the named queries."""
