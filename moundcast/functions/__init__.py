"""Column expressions for dates and times, names, odds and pitching statistics. All run in the JVM."""
