"""Column expressions that use only Spark built-in functions and run on the JVM."""
