"""Column expressions for legacy text, numbers, timestamps and codes. All of them run in the JVM."""
