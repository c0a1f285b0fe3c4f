"""Business formulas as Spark SQL expressions.

Each function takes and returns SQL expression strings for use in ``selectExpr``, ``where`` or ``expressions.named``.
They use only Spark built-in functions. A SQL string needs one JVM call, whereas a ``Column`` needs several per
operator, which can add seconds to a short query or a micro-batch.
"""
