"""Column expressions shared by the operators; all are built-in JVM expressions, no Python UDFs."""
