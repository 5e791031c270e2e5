"""Caching of intermediate results shared by the builds of a single run."""

from collections.abc import Callable, Hashable
from typing import Any

from pyspark.sql import DataFrame


class SharedResultCache:
    """Cache of results from earlier builds, looked up by the input DataFrame's logical plan.

    Stored directories are immutable, so equivalent plans over them produce the same rows. Different
    inputs, rules, settings or code produce a different plan. Use an instance for one run only: its
    entries reference draft and scratch directories that may be deleted afterwards.
    """

    def __init__(self) -> None:
        self._results: dict[Hashable, list[tuple[DataFrame, Any]]] = {}

    def once[Result](
        self, cache_key: Hashable, df: DataFrame, compute: Callable[[], Result]
    ) -> Result:
        """Return the cached result for ``cache_key`` and ``df``, calling ``compute`` on a miss."""
        entries = self._results.setdefault(cache_key, [])
        for cached_df, result in entries:
            # sameSemantics ignores column names, so compare the schemas as well.
            if df.schema == cached_df.schema and df.sameSemantics(cached_df):
                return result
        result = compute()
        entries.append((df, result))
        return result
