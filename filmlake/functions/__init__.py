"""Column expressions that use only built-in Spark functions, so all data stays in the JVM."""
