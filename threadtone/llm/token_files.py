"""Read and write a tokenized corpus as grammar-compressed shards with random access.

The directory contains two Parquet tables:

- ``shards`` has one row per shard of whole documents: its partition (``part``), its ``offset`` in
  that partition, its ``doc_ids`` and their ``doc_tokens``, and the fields of its ``Grammar``.
- ``index`` has each partition's global ``first_token`` offset and its ``n_tokens``. There is one
  partition per write task, so the index is small and shards can be read without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadtone.llm.buffers import blob_array, lengths_to_offsets, split_batches
from threadtone.llm.frames import ids_and_texts, materialize
from threadtone.llm.grammar import Grammar, compress, extract
from threadtone.llm.tokens import BATCH_BYTES, DocumentEncoder
from threadtone.operators.joins import rows_with_keys
from threadtone.runtime import releasing_shuffles
from threadtone.sources.files import Location

_SHARDS_SCHEMA = (
    "part long, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>,"
    " terminals long, rules binary, lengths binary, symbols binary, seek binary"
)
_INDEX_SCHEMA = "part long, first_token long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Rows are megabytes each, so check the size after every row to keep row groups small.
_LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}


def write_token_files(
    docs: DataFrame,
    encoder: DocumentEncoder,
    path: str,
    shard_text_bytes: int = BATCH_BYTES,
) -> None:
    """Write all documents' token ids in ascending ``doc_id`` order. ``path`` must not exist.

    A null or empty text is encoded as just the end id, and a text larger than a shard gets its own
    shard. Rows are not deduplicated: null ids sort first, and duplicate ids are ordered by text
    hash. Other columns are ignored, and empty input produces a directory with no shards. Output is
    staged, so the directory appears only once the write is complete.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in split_batches(batches, shard_text_bytes):
            ids, offsets = encoder.encode(batch["text"])
            position = {"part": partition_id, "offset": offset, "n_tokens": len(ids)}
            contents = {
                "doc_ids": batch["doc_id"].to_pylist(),
                "doc_tokens": np.diff(offsets),
            }
            grammar = compress(ids, encoder.id_count)._asdict()
            yield pa.RecordBatch.from_pylist([position | contents | grammar], schema)
            offset += len(ids)

    schema = to_arrow_schema(StructType.fromDDL(_SHARDS_SCHEMA))
    spark = docs.sparkSession
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    ordered = (
        ids_and_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = ordered.mapInArrow(encode, _SHARDS_SCHEMA)
    with Location(spark, path).staged() as staging_dir, releasing_shuffles(spark):
        shards.write.options(**_LARGE_ROW_OPTIONS).parquet(
            (staging_dir / "shards").path
        )
        written_shards = spark.read.schema(_SHARDS_SCHEMA).parquet(
            (staging_dir / "shards").path
        )
        sizes = written_shards.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
        first_token = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
        sizes.withColumn("first_token", first_token).write.parquet(
            (staging_dir / "index").path
        )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _decode_documents(shard, 0, len(shard["doc_ids"]))
            for shard in _rows(batches)
        )

    return _read_shards_with_offsets(spark, path, _index(spark, path)).mapInArrow(
        decode, _DOCUMENTS_SCHEMA
    )


def fetch_documents(path: str, requested: DataFrame) -> DataFrame:
    """Return the ``read_documents`` rows whose ``doc_id`` is in ``requested`` (of any size).

    Shard id lists are scanned first, without reading the grammars. Only shards containing a
    requested document are shuffled, and each is decompressed only from its first match to its last.

    Null and unknown ids match nothing. Requested ids are deduplicated, but an id written twice
    returns both rows. Other columns are ignored, and empty input returns an empty DataFrame.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _rows(batches):
            indices = np.sort(shard["places"])
            yield _decode_documents(shard, indices[0], indices[-1] + 1).take(
                indices - indices[0]
            )

    shards = _read_shards_with_offsets(
        requested.sparkSession, path, _index(requested.sparkSession, path)
    )
    doc_ids = materialize(requested.select(F.col("doc_id").cast("long")).distinct())
    join_keys = ["part", "offset", "first_token"]
    doc_positions = shards.select(
        *join_keys, F.posexplode("doc_ids").alias("place", "doc_id")
    )
    matches = rows_with_keys(doc_positions, doc_ids, "doc_id").groupBy(join_keys)
    matches = materialize(matches.agg(F.collect_list("place").alias("places")))
    # The first two keys prune files and row groups; the third uniquely identifies a shard.
    for key in join_keys:
        shards = rows_with_keys(shards, matches, key)
    return shards.join(matches.hint("merge"), join_keys).mapInArrow(
        decode, _DOCUMENTS_SCHEMA
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token range ``[start, stop)`` as one row of ``start`` and ``ids`` per shard."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _rows(batches):
            first_token = shard["first_token"]
            ids = extract(
                _load_grammar(shard), max(start - first_token, 0), stop - first_token
            )
            yield pa.record_batch(
                {"start": [max(start, first_token)], "ids": [ids.tobytes()]}
            )

    first_token = F.col("first_token")
    end = F.col("first_token") + F.col("n_tokens")
    overlaps = F.greatest(first_token, F.lit(start)) < F.least(end, F.lit(stop))
    index = _index(spark, path).where(overlaps)
    min_part, max_part = index.agg(F.min("part"), F.max("part")).first()
    shards = _read_shards_with_offsets(spark, path, index).where(
        F.col("part").between(min_part, max_part)
    )
    return shards.where(overlaps).mapInArrow(decode, "start long, ids binary")


def _index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def _read_shards_with_offsets(
    spark: SparkSession, path: str, index: DataFrame
) -> DataFrame:
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    joined = shards.join(F.broadcast(index.drop("n_tokens")), "part")
    return joined.withColumn("first_token", F.col("first_token") + F.col("offset"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _decode_documents(shard: dict, start: int, stop: int) -> pa.RecordBatch:
    """Decompress the documents at indices ``[start, stop)`` in a shard."""
    offsets = lengths_to_offsets(shard["doc_tokens"])[start : stop + 1]
    ids = extract(_load_grammar(shard), offsets[0], offsets[-1])
    columns = {
        "doc_id": pa.array(shard["doc_ids"][start:stop], pa.int64()),
        "start": shard["first_token"] + offsets[:-1],
        "n_tokens": np.diff(offsets),
        "ids": blob_array(ids, offsets - offsets[0]),
    }
    return pa.record_batch(columns)


def _load_grammar(shard: dict) -> Grammar:
    return Grammar(*(shard[name] for name in Grammar._fields))
