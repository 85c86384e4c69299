"""Column functions: scalar text, number and date helpers, nested data helpers,
user-defined function wrappers and reproducible random generators."""
