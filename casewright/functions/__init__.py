"""Column expressions that use only built-in Spark functions and so run in the JVM."""
