"""Column expressions for parsing, validation and metrics, all evaluated in the JVM."""
