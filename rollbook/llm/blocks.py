"""Shuffle large numbers of small records as compressed blocks instead of individual rows."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import as_bytes, runs, slice_batches

_BLOCK_SCHEMA = "group int, block binary"


@dataclass(frozen=True)
class BlockPacker:
    """Packs Arrow records into (group, block) rows. Each ``group`` must be less than ``groups``.

    Splitting one text slice across millions of groups would produce single-record blocks, so each
    pass splits its input into at most ``fan_out`` buckets. If there are more groups than that,
    blocks are shuffled by bucket and repacked into finer buckets, as in a radix sort.
    """

    schema: pa.Schema
    groups: int
    fan_out: int = 2048

    def blocks(
        self,
        texts_df: DataFrame,
        make_records: Callable[[pa.RecordBatch], pa.RecordBatch],
    ) -> DataFrame:
        """Apply ``make_records`` to each slice of ``texts_df`` and pack the output into blocks."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                self._pack(make_records(batch), self.fan_out)
                for batch in slice_batches(batches)
            )

        blocks_df = texts_df.mapInArrow(pack_batches, _BLOCK_SCHEMA)
        num_buckets = self.fan_out
        while num_buckets < self.groups:
            salt = F.spark_partition_id() % (self.groups // num_buckets + 1)
            shuffled_df = blocks_df.repartition("group", salt).sortWithinPartitions(
                "group"
            )
            num_buckets *= self.fan_out
            blocks_df = shuffled_df.mapInArrow(
                partial(self._repack, num_buckets), _BLOCK_SCHEMA
            )
        return blocks_df

    def unpack(self, blocks: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
        """Decompress one or more blocks into a single record batch."""
        buffers = map(
            zstandard.ZstdDecompressor().decompress, as_bytes(blocks["block"])
        )
        return pa.concat_batches(
            [pa.ipc.read_record_batch(buf, self.schema) for buf in buffers]
        )

    def _repack(
        self, num_buckets: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return (
            self._pack(self.unpack(batch), num_buckets)
            for batch in slice_batches(batches, "block")
        )

    def _pack(self, records: pa.RecordBatch, num_buckets: int) -> pa.RecordBatch:
        bucket_ids = records["group"].to_numpy() % min(num_buckets, self.groups)
        order = np.argsort(bucket_ids, kind="stable")
        records, bucket_ids = records.take(order), bucket_ids[order]
        compress = zstandard.ZstdCompressor(level=1).compress
        bucket_slices = runs(bucket_ids)
        blocks = [compress(records[rows].serialize()) for rows in bucket_slices]
        return pa.record_batch(
            {
                "group": pa.array(
                    [bucket_ids[rows.start] for rows in bucket_slices], pa.int32()
                ),
                "block": pa.array(blocks, pa.binary()),
            }
        )
