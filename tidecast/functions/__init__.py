"""Column-expression helpers. Everything here stays inside Spark's generated code."""
