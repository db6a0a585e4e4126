"""Reading and validating the raw logs, and the tables and outbox the jobs write."""
