"""Name matching.  Database names compare case-insensitively and ignore
trailing blanks, so every join on a name goes through ``name_key``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(c) -> Column:
    """Lower-case name without trailing blanks."""
    return F.lower(F.rtrim(_col(c)))


def drive_letter(c) -> Column:
    """Upper-case first character of a physical path."""
    return F.upper(F.substring(_col(c), 1, 1))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
