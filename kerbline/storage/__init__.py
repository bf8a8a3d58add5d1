"""Storage for intermediate results and idempotent job output."""
