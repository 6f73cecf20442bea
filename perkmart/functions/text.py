"""Normalisation of keys and labels."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, translate

from perkmart.functions.columns import ColumnOrName, as_column

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trim_key(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes spaces."""
    return btrim(as_column(text), lit(WHITE_SPACE))


def normalize_label(text: ColumnOrName) -> Column:
    """Trim text and lowercase ASCII letters, for comparing manually entered values."""
    return translate(trim_key(text), string.ascii_uppercase, string.ascii_lowercase)
