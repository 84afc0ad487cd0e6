"""Column expressions. All run in the JVM and give the same result in any time zone and ANSI mode."""
