"""Column expressions for money, time, text and CSV fields. All of them run inside the JVM."""
