"""Column expressions. All run in the JVM, except for HTML element extraction."""
