"""Column expressions for date arithmetic, labels, ratios and text. All run in the JVM, without Python UDFs."""
