"""Batched pandas processing for large numbers of small groups.

``applyInPandas`` adds a few milliseconds of overhead per group, more than it takes to process a
short history or a watchlist. Sorted rows can instead be sent to Python in batches of many groups.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame


def map_whole_groups(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by ``key`` and then ``order_by``.

    A batch is at most an Arrow batch plus one group, so group sizes must be bounded.
    """

    def process_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffered_group = None
        for batch in batches:
            rows = pd.concat([buffered_group, batch], ignore_index=True)
            in_last_group = rows[key] == rows[key].iloc[-1]
            buffered_group = rows[in_last_group]
            if not in_last_group.all():
                yield func(rows[~in_last_group])
        if buffered_group is not None:
            yield func(buffered_group)

    return (
        df.repartition(key)
        .sortWithinPartitions(key, *order_by)
        .mapInPandas(process_batches, schema)
    )
