"""Positive and negative polarity. Each has its own classifier; a comment can be both or neither."""

from pyspark.sql import Column
from pyspark.sql import functions as F

POLARITIES = ("pos", "neg")


def explode_polarities(**templates: str) -> Column:
    """Return a generator column that unpivots paired columns into one row per polarity.

    ``explode_polarities(margin="z_{}")`` yields the columns ``polarity`` and ``margin``, with
    ``margin`` taken from ``z_pos`` in one row and ``z_neg`` in the other.
    """

    def build_struct(polarity: str) -> Column:
        fields = [
            F.col(source.format(polarity)).alias(name)
            for name, source in templates.items()
        ]
        return F.struct(F.lit(polarity).alias("polarity"), *fields)

    return F.inline(F.array(*map(build_struct, POLARITIES)))
