"""Column expressions that take column names and are evaluated entirely in the JVM."""
