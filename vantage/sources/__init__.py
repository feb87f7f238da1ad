"""Table binding (declared schemas, schema checks) and stored outputs."""
