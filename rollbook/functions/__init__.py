"""Column expressions that clean and classify scalar values, all evaluated in the JVM."""
