"""Column expressions shared across the library. All of them run inside the JVM."""
