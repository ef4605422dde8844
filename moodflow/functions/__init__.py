"""Column expressions shared by batch and streaming operators (all JVM-side built-ins)."""
