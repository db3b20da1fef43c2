"""Transfer per-token values, such as log-probabilities or labels, between tokenizers.

The tokens in an alignment group cover the same bytes on both sides, so values are only transferred
within their group. No shuffle is required.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.llm.alignment import Tokens
from threadtone.llm.buffers import slice_by_bytes

# Arrow aggregate function for each ``how`` option.
_AGGREGATES = {"share": "sum", "mean": "mean", "max": "max"}
_OTHER_SIDE = {"a": "b", "b": "a"}
_TOKENS_PER_SLICE = 1 << 19


def transfer_token_values(
    aligned_df: DataFrame, values_col: str, source: str = "a", how: str = "share"
) -> DataFrame:
    """Map source token values to the other side, adding ``carried`` with one double per token.

    ``aligned_df`` is the output of ``align_tokens``, and ``values_col`` holds one number per token
    of the ``source`` side (``a`` or ``b``). With ``share``, each group's sum is split evenly across
    its target tokens, which preserves the text's total log-probability. With ``mean`` or ``max``,
    each target token gets its group's aggregate, which suits loss weights and masks.

    Null values are skipped, and an all-null group yields nulls. The result is null if the input
    array is null or has the wrong length, and an empty array if the row has no tokens. Rows of any
    length are processed independently, so null and duplicate ids pass through, and empty input
    yields empty output. Other columns are preserved, but an existing ``carried`` is overwritten.
    """
    if source not in _OTHER_SIDE or how not in _AGGREGATES:
        raise ValueError(
            f"Need side a or b and one of {list(_AGGREGATES)}, got {source}, {how}"
        )

    @F.arrow_udf("array<double>")
    def transfer_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_bytes(
                pc.struct_field(batch, [source, "closes"]), _TOKENS_PER_SLICE
            ):
                yield _transfer_batch(*batch[row_slice].flatten(), how)

    source_col, target_col = (
        F.col(f"alignment.{side}").alias(side) for side in (source, _OTHER_SIDE[source])
    )
    num_tokens = F.length(f"alignment.{source}.closes")
    length_matches = F.size(values_col) == num_tokens
    null_array = F.array_repeat(F.lit(None).cast("double"), num_tokens)
    values = (
        F.when(length_matches, F.col(values_col).cast("array<double>"))
        .otherwise(null_array)
        .alias("numbers")
    )
    return aligned_df.withColumn(
        "carried",
        F.when(length_matches, transfer_udf(F.struct(source_col, target_col, values))),
    )


def _transfer_batch(
    source_array: pa.StructArray,
    target_array: pa.StructArray,
    values: pa.ListArray,
    how: str,
) -> pa.Array:
    source = Tokens.of(source_array)
    target = Tokens.of(target_array)
    source_group_ids, target_group_ids = (
        np.cumsum(side.closes) - side.closes for side in (source, target)
    )
    tokens = pa.table({"group": source_group_ids, "number": values.flatten()})
    groups = tokens.group_by("group", use_threads=False).aggregate(
        [("number", _AGGREGATES[how])]
    )
    group_values = groups.sort_by("group")[
        f"number_{_AGGREGATES[how]}"
    ].combine_chunks()
    if how == "share":
        group_values = pc.divide(group_values, np.bincount(target_group_ids))
    return pa.ListArray.from_arrays(target.offsets, group_values.take(target_group_ids))
