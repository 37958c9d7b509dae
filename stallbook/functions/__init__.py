"""Column expressions for exact monetary arithmetic, drop detection, and typed JSON access."""
