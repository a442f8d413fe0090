"""Column builders: pure expressions that run inside whole-stage code generation."""
