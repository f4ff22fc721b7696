"""Column expressions that use Spark's built-in functions so that Catalyst can optimize them."""
