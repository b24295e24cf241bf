"""Column expressions shared by the pipelines (all JVM-side built-ins)."""
