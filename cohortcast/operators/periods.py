"""Convert between curve arrays and per-period rows, and aggregate curves element-wise."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, posexplode_outer

from cohortcast.functions.curves import array_of
from cohortcast.operators.relational import explode_constants

# Number of weeks in a quarter.
BLOCK_PERIODS = 13


def by_period(
    df: DataFrame, keys: Sequence[str], first_period: int = 1, **curves: Column | str
) -> DataFrame:
    """Explode equal-length arrays into one row per `period`, with `keys` and a column for each array."""
    arrays = [
        (col(curve) if isinstance(curve, str) else curve).alias(f"_{name}")
        for name, curve in curves.items()
    ]
    first_col, *other_cols = curves
    # posexplode_outer stops the optimizer from inferring a filter on the array, which would evaluate it twice.
    exploded_df = df.select(*keys, *arrays).select(
        "*", posexplode_outer(f"_{first_col}").alias("_index", first_col)
    )
    return exploded_df.selectExpr(
        *(f"`{key}`" for key in keys),
        f"_index + {first_period} AS period",
        first_col,
        *(f"_{name}[_index] AS {name}" for name in other_cols),
    )


@dataclass(frozen=True)
class PeriodBlockAggregator:
    """Aggregates curves of `length` periods in fixed-size blocks.

    One row per period requires 52 group lookups per subscriber, while one aggregate per period makes the plan too wide
    for whole-stage code generation. Four blocks of 13 avoid both problems: `split` the rows, group by the keys and
    `block`, aggregate with `of_curves`, and finish with `to_points` or `to_curves`.
    """

    length: int

    @property
    def size(self) -> int:
        return min(self.length, BLOCK_PERIODS)

    def split(self, df: DataFrame) -> DataFrame:
        """Replicate each row per `block`, identified by the index of its first period within the curve."""
        return explode_constants(df, "block", range(0, self.length, self.size))

    def of_curves(self, template: str) -> Column:
        """Build an array of the SQL `template` for each period in the block. {0} is the index into the full curve."""
        return array_of(template, (f"block + {offset}" for offset in range(self.size)))

    def of_blocks(self, template: str) -> Column:
        """Build an array like `of_curves`, for re-aggregating existing blocks. {0} is the index into the block."""
        return array_of(template, range(self.size))

    def to_points(
        self,
        blocks: DataFrame,
        keys: Sequence[str],
        array_cols: Sequence[str],
        first: int = 1,
    ) -> DataFrame:
        """Explode blocks into one row per key and `period`, numbering periods from `first`."""
        exploded_df = by_period(
            blocks, [*keys, "block"], first, **dict(zip(array_cols, array_cols))
        )
        periods_df = exploded_df.withColumn(
            "period", col("period") + col("block")
        ).drop("block")
        return periods_df.filter(col("period") < first + self.length)

    def to_curves(
        self, blocks: DataFrame, keys: Sequence[str], array_col: str
    ) -> DataFrame:
        """Concatenate the blocks of `array_col` into one row per key. Other columns take the first block's value."""
        if self.size == self.length:
            return blocks.drop("block")
        concat_sql = f"slice(flatten(sort_array(collect_list(struct(block, {array_col}))).{array_col}), 1, {self.length})"
        return blocks.groupBy(*keys).agg(
            *(
                expr(
                    concat_sql if name == array_col else f"min_by({name}, block)"
                ).alias(name)
                for name in blocks.drop(*keys, "block").columns
            )
        )
