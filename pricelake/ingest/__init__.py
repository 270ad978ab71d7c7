"""Parse provider responses into bronze rows."""
