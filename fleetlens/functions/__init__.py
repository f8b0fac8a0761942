"""Shared column expressions used by the operators.

All are built from Spark's own functions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from fleetlens.functions.names import drive_letter, name_key

__all__ = [
    "drive_letter",
    "name_key",
]
