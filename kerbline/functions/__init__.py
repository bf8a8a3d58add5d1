"""Column expressions. All are built-in Spark expressions, so they run in generated JVM code."""
