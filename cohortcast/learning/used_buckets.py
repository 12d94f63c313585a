"""Feature selection that prunes hashed vectors to the buckets present in the training data.

On every iteration, MLlib sends the driver a dense gradient with one value per bucket. Most hash buckets are empty by
design and would get a coefficient of 0, so dropping them gives the same model with a fraction of the network traffic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode, unwrap_udt


class UsedBucketSelector(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Keeps only the given `buckets` of the sparse vectors in `features` and reindexes them from 0."""

    buckets = Param(
        Params._dummy(),
        "buckets",
        "the buckets to keep, in rising order",
        TypeConverters.toListInt,
    )

    @classmethod
    def of(cls, examples: DataFrame) -> UsedBucketSelector:
        used_buckets = examples.select(
            explode(unwrap_udt("features")["indices"]).alias("bucket")
        ).distinct()
        selector = cls()
        selector.set(
            selector.buckets, sorted(used_buckets.toArrow()["bucket"].to_pylist())
        )
        return selector

    def _transform(self, dataset: DataFrame) -> DataFrame:
        used_buckets = np.array(self.getOrDefault(self.buckets), np.int32)

        # Use a UDF because MLlib's `VectorSlicer` would scan all the buckets for every row.
        def select_buckets(indices: pa.Array, values: pa.Array) -> pa.Array:
            buckets = indices.flatten().to_numpy()
            offsets = indices.offsets.to_numpy()
            new_indices = np.searchsorted(used_buckets, buckets)
            is_used = used_buckets.take(new_indices, mode="clip") == buckets
            new_offsets = np.append(0, np.cumsum(is_used))[offsets - offsets[0]].astype(
                np.int32
            )
            sparse_vectors = {
                "type": pa.array(np.zeros(len(indices), np.int8)),
                "size": pa.array(np.full(len(indices), len(used_buckets), np.int32)),
                "indices": pa.ListArray.from_arrays(
                    new_offsets, new_indices[is_used].astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(
                    new_offsets, values.flatten().filter(is_used)
                ),
            }
            return pa.StructArray.from_arrays(
                list(sparse_vectors.values()), list(sparse_vectors)
            )

        vectors = unwrap_udt("features")
        return dataset.withColumn(
            "features",
            arrow_udf(select_buckets, VectorUDT())(
                vectors["indices"], vectors["values"]
            ),
        )
