"""Column expressions for strings, numbers and dates, all evaluated entirely in the JVM."""
