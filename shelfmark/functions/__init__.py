"""Column expressions: built-in Spark SQL only, evaluated inside the JVM."""
