"""Principal component analysis (PCA) projection of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit

from tarnworks.operators.matrices import from_matrix, to_matrix
from tarnworks.session import ship_package


def with_principal_components(
    df: DataFrame, output_col: str, n_components: int = 2
) -> DataFrame:
    """Add an array column with the mean-centered ``vector`` projected onto its top principal components.

    Each component is a unit vector, signed so that its largest-magnitude entry is positive. ``df`` is scanned twice.
    """
    ship_package(df.sparkSession)
    moments = _second_moments(df)
    if moments is None:
        return df.withColumn(output_col, lit(None).cast("array<double>"))
    mean = moments[-1, :-1]
    components = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))[1][:, ::-1][
        :, :n_components
    ]
    components = components * np.sign(
        components[np.abs(components).argmax(axis=0), range(components.shape[1])]
    )

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return from_matrix((to_matrix(vectors) - mean) @ components)

    return df.withColumn(output_col, project("vector"))


def _second_moments(df: DataFrame) -> np.ndarray | None:
    """Return the mean outer product of the vectors augmented with a trailing 1, so the last row holds their mean.

    Each task computes a partial sum, and Spark aggregates these matrices. Their size depends only on the vector
    dimension, not on the row count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        augmented = (
            np.pad(to_matrix(batch["vector"]), ((0, 0), (0, 1)), constant_values=1)
            for batch in batches
        )
        total = sum(matrix.T @ matrix for matrix in augmented)
        if np.ndim(total):
            yield pa.record_batch(
                {"entry": np.arange(total.size), "total": total.ravel()}
            )

    partial_df = df.select("vector").mapInArrow(
        sum_partition, "entry bigint, total double"
    )
    sums = (
        partial_df.groupBy("entry")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("entry")["total"]
        .to_numpy()
    )
    return sums.reshape(-1, round(len(sums) ** 0.5)) / sums[-1] if len(sums) else None
