"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output documents, and the directory of input
tables. All stages except the last preserve their input columns.

Line deduplication removes exactly the content that identifies a text as a near-duplicate or as
benchmark contamination. The two stages after it therefore check each incoming document twice:
once on its current text, and once on its original text in the input table.

Null and empty texts are dropped by the quality rules; later stages keep them. Texts are evaluated
in full, regardless of length. Rows with a null id pass through both deduplication stages unchanged,
and rows that share an id are collapsed into one. Empty input produces empty output. An integer
``n_chars`` column is updated when lines are removed, and all other columns pass through regardless
of their names.
"""

import argparse
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from threadtone.llm.decontamination import find_contamination
from threadtone.llm.frames import materialize
from threadtone.llm.line_dedup import remove_repeated_lines
from threadtone.llm.near_dedup import drop_near_duplicates, find_duplicate_ids
from threadtone.llm.packing import (
    assemble_sequences,
    chunk_documents,
    estimate_group_count,
    pack_chunks,
)
from threadtone.llm.quality import apply_quality_rules, standard_rules
from threadtone.llm.queries import read_table, load_word_encoder
from threadtone.operators.joins import sparse_join
from threadtone.runtime import (
    releasing_shuffles,
    releasing_tables,
    session_builder,
    work_folder,
)
from threadtone.sources.files import Location
from threadtone.sources.run_record import claim_output, files_digest


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return _unpack_columns(
        apply_quality_rules(_pack_columns(docs)).filter("kept"), docs
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop edited documents that fail a quality rule."""
    is_modified = F.size("removed_runs") > 0
    should_drop = is_modified & reduce(or_, standard_rules().values())
    # The explode generator stops Spark from recomputing the text for each rule that reads it.
    cleaned_df = remove_repeated_lines(_pack_columns(docs)).withColumn(
        "text", F.explode(F.array("text"))
    )
    cleaned_df = cleaned_df.filter(~should_drop)
    if "n_chars" in docs.columns and isinstance(
        docs.schema["n_chars"].dataType, IntegralType
    ):
        length = F.length("text").try_cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(is_modified, length).otherwise(F.col("row.n_chars"))
        cleaned_df = cleaned_df.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return _unpack_columns(cleaned_df, docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% overlap of five-word shingles)."""
    original_df = read_table(spark, sf_dir, "documents")
    return drop_near_duplicates(
        docs,
        known=find_duplicate_ids(
            original_df, among=_find_line_subset_ids(docs, original_df)
        ),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the current or original words match benchmark text."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    original_df = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    contaminated_df = materialize(
        find_contamination(original_df, benchmark_df).filter("contaminated")[
            "doc_id", "text"
        ]
    )
    candidates_df = sparse_join(
        docs["doc_id", "text"], contaminated_df, "doc_id", "semi"
    )
    remaining_df = sparse_join(
        _pack_columns(docs),
        _find_line_subset_ids(candidates_df, contaminated_df),
        "doc_id",
        "anti",
    )
    checked_df = find_contamination(remaining_df, benchmark_df)
    return _unpack_columns(checked_df.filter(~F.col("contaminated")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids, their checksum and its sequence position."""
    packed_df = pack_chunks(
        chunk_documents(docs, load_word_encoder(spark)), estimate_group_count(docs)
    )
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet in the shared directory."""
    return run_pipeline(spark, sf_dir, work_folder(spark, "corpus"))


def run_pipeline(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write each stage's result under its name in ``output``, and return the last one.

    Each result is written atomically, after which the stage's intermediate tables are deleted.
    A restarted run reuses existing results, so use a new ``output`` for different input.
    """
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        destination = Location(spark, output) / name
        if not destination.exists():
            with releasing_tables(spark):
                _write_atomically(stage(spark, docs, folder), destination)
        docs = spark.read.parquet(destination.path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the stages, write the padded ``sequences``, and print each table's row count.

    A run is not resumed if its document or benchmark files have changed since it started.
    """
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "--input", required=True, help="holds documents and benchmark as Parquet"
    )
    parser.add_argument("--output", required=True, help="gets a table for each stage")
    args = parser.parse_args(argv)

    spark = session_builder("threadtone-corpus").getOrCreate()
    output = Location(spark, args.output)
    tables = {
        name: read_table(spark, args.input, name) for name in ("documents", "benchmark")
    }
    claim_output(
        output, {f"{name}_files": files_digest(table) for name, table in tables.items()}
    )
    chunks_df = run_pipeline(spark, args.input, args.output)
    if not (output / "sequences").exists():
        _write_atomically(assemble_sequences(chunks_df), output / "sequences")
    for name in [*dict(STAGES), "sequences"]:
        print(f"{name}: {spark.read.parquet((output / name).path).count()} rows")


def _write_atomically(rows: DataFrame, destination: Location) -> None:
    with destination.staged() as staging, releasing_shuffles(destination.spark):
        rows.write.parquet(staging.path)


def _find_line_subset_ids(docs: DataFrame, original_df: DataFrame) -> DataFrame:
    """Return each ``doc_id`` whose current lines all occur in its original text."""
    line_hash = F.explode(
        F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    )
    current_lines_df, original_lines_df = (
        df.select("doc_id", line_hash.alias("line")) for df in (docs, original_df)
    )
    combined_df = current_lines_df.withColumn("was", F.lit(False)).union(
        original_lines_df.withColumn("was", F.lit(True))
    )
    line_flags_df = combined_df.groupBy("doc_id", "line").agg(
        F.max("was").alias("was"), F.min("was").alias("cut")
    )
    doc_flags_df = (
        line_flags_df.filter("NOT cut")
        .groupBy("doc_id")
        .agg(F.min("was").alias("all_were"))
    )
    return materialize(doc_flags_df.filter("all_were").select("doc_id"))


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so operator output cannot overwrite them."""
    row_struct = F.struct(docs["*"]).dropFields("text")
    return docs.select("doc_id", "text", row_struct.alias("row"))


def _unpack_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return packed_df.select(
        *(
            name if name == "text" else F.col("row")[name].alias(name)
            for name in docs.columns
        )
    )


if __name__ == "__main__":
    main()
