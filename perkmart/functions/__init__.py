"""Column expressions for dates, keys, money and CSV fields. All of them run inside the JVM."""
