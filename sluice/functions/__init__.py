"""Column expressions shared by the landing and staging jobs (all JVM-side built-ins)."""
