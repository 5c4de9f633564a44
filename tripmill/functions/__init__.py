"""Column expressions for timestamps, points, CSV fields and keys. All run in the JVM, without UDFs."""
