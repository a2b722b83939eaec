"""Column expressions. Each returns a ``Column`` built only from Spark built-ins."""
