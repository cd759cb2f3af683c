"""Column expressions for text, timestamps, JSON and trend scores, all evaluated in the JVM."""
