"""Column expressions shared by all jobs. Each one runs in the JVM."""
