"""Column functions that parse text into typed values, evaluated entirely in the JVM."""
