"""Job plans: read the tables, run operators, write and return results."""
