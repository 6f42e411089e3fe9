"""Column expressions that run natively in the JVM, without Python UDFs."""
