"""Column expressions: JSON access, text tokens, numbers and arrays.

Everything here builds native Spark expressions, so it runs inside
whole-stage code generation and never calls back into Python.
"""
