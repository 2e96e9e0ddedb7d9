"""Column expressions shared by batch and streaming operators.

Everything here returns a ``Column`` built from Spark's built-in functions,
so it runs inside whole-stage code generation on the executors.
"""
