"""As-of lookups: for each row, the newest version of its key at that moment.

Rows and versions are laid in one line per key, in their common order, and the newest
version so far is carried along.  No row meets more than one version, and a key that
holds much of the data is cut into ranges like every ordered scan
(:mod:`rivulet.operators.ordered`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ordered import DEFAULT_ROWS_PER_BUCKET, Prefix, keyed_prefix


def as_of(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    order: str,
    columns: Sequence[str],
    version_key: str | None = None,
    name: str = "version",
    rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """``rows`` with the struct ``name``: ``order`` and ``columns`` of the version in effect.

    That is the one with the largest ``order`` at or below the row's among the versions
    whose ``version_key`` equals the row's ``key``.  The struct is null for a null key, an
    unknown one, and one whose first version comes later.
    """
    version = F.struct(order, *columns)
    line = rows.where(F.col(key).isNotNull()).select(
        F.col(key).alias("k"), F.col(order).alias("o"), F.lit(1).alias("side"), F.struct(*rows.columns).alias("row")
    )
    changes = versions.select(F.col(version_key or key).alias("k"), F.col(order).alias("o"), F.lit(0).alias("side"), version.alias("v"))
    both = line.unionByName(changes, allowMissingColumns=True)
    carried = keyed_prefix(both, ["k"], "o", [Prefix("found", "max", F.col("v"))], rows_per_bucket, tiebreak=["side"])
    found = carried.where(F.col("side") == 1).select("row.*", F.col("found").alias(name))
    # Rows without a key have nothing to look up, so they stay out of the exchange.
    without = rows.where(F.col(key).isNull())
    return found.unionByName(without.withColumn(name, F.lit(None).cast(found.schema[name].dataType)))
