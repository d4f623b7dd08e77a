"""Column expressions shared by the operators: number syntax, text
trimming and calendar arithmetic, all built from Spark's own functions so
they stay inside whole-stage code generation."""
