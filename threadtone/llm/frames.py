"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.runtime import materialize_table, releasing_shuffles


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name), F.lit(""))


def ids_and_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long, and ``text`` with nulls replaced by empty strings."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append a struct's fields as columns, replacing any existing columns with the same names."""
    temp_col = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_col, struct_col)
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Materialize ``df`` as a table in the shared directory and release its shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialize_table(df, **options)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each ``doc_id``, and drop rows with a null id.

    Ids are checked for duplicates first, so texts are shuffled only if an id repeats.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return docs
    row = F.struct(docs["*"])
    selected_row = F.max_by(row, F.struct(F.col("text"), F.xxhash64(F.to_json(row))))
    return docs.groupBy("doc_id").agg(selected_row.alias("row")).select("row.*")


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``keys``, or return all rows if within the limit."""
    row_count = df.count()
    if row_count <= max_rows:
        return df
    bucket = F.pmod(F.xxhash64(F.lit("sample"), *keys), F.lit(row_count))
    return df.filter(bucket < max_rows).orderBy(bucket, *keys).limit(max_rows)
