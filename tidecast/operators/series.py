"""User functions over whole series, for what column expressions and windows cannot say."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidecast.config import ship_package

SeriesFunction = Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


def transform_series(df: DataFrame, keys: Sequence[str], time: str, function: SeriesFunction,
                     added: str | StructType) -> DataFrame:
    """``df`` with the columns ``added`` (names and types) that ``function`` makes for each series.

    ``function`` is called once a series. It gets the series' rows in the order of ``time``, in pieces of
    bounded size, and yields a frame with the new columns for every piece; what it has to remember from
    piece to piece stays in its local variables. So a series need not fit in memory. A frame with another
    number of rows than its piece fails the job. Rows with the same time come in any order.
    """
    added = added if isinstance(added, StructType) else StructType.fromDDL(added)
    schema = StructType([*df.schema.fields, *added.fields])
    new = added.names

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: deque[pd.DataFrame] = deque()

        def pieces() -> Iterator[pd.DataFrame]:
            for batch in batches:
                waiting.append(batch.reset_index(drop=True))
                yield waiting[-1]

        for made in function(pieces()):
            if not waiting or len(made) != len(waiting[0]):
                raise ValueError(f"a series function returned {len(made)} rows for {len(waiting[0]) if waiting else 0}")
            given = waiting.popleft()
            yield given.assign(**{c: made[c].to_numpy() for c in new})
        left = sum(map(len, waiting)) + sum(map(len, batches))
        if left:
            raise ValueError(f"a series function returned nothing for {left} rows")

    ship_package(df.sparkSession)
    # the order by time holds within each group, since grouping asks for an order by the keys only
    ordered = df.repartition(*keys).sortWithinPartitions(*keys, time)
    return ordered.groupBy(*keys).applyInPandas(run, schema)
