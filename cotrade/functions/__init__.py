"""Column expressions shared by the jobs. Every helper returns a pyspark Column built only
from built-in functions, so it stays inside whole-stage code generation."""
