"""Column-level helpers: text cleaning, value parsing and message formatting.

Everything here builds ``Column`` expressions from Spark built-ins, so it runs
inside the JVM and within whole-stage code generation.
"""
