"""Column expression builders. Each function takes and returns Spark SQL expression strings.

A record has 42 fields and most transformations apply to many of them. With strings, a wide projection needs one JVM
call per column rather than one per operator, and the same expression works in ``selectExpr``, ``where`` and SQL lambdas.
"""
