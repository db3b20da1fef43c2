"""Text preprocessing and n-gram statistics for the whole archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtone.functions import text
from threadtone.functions.text import DEFAULT_TEXT, VIEWS, TextOptions
from threadtone.operators import ngrams
from threadtone.operators.text import sanitize, with_clean_text, with_terms
from threadtone.sources.archive import Archive

# Cleaning steps applied to the `text` column of the `texts` relation before tokenization.
_STAGES_TEMPLATE = r"""
SELECT *,
    regexp_replace(text, '[{space}+]\\n[{space}+]', ' ', 'g') AS unpadded,
    regexp_replace(replace(unpadded, '\n', ' '), '[{separators}]', ' ', 'g') AS spaced,
    regexp_replace(spaced, '\(https?://[^{space}]+\)\.', '.', 'g') AS stopped,
    translate(regexp_replace(stopped, 'https?://[^{space}]+', '', 'g'), '[]', '') AS unlinked,
    CASE WHEN regexp_matches(unlinked, '/[r|u][^{space}]')
        THEN regexp_replace(unlinked, '/', '') ELSE unlinked END AS unslashed
FROM texts
"""
# Build the four text views (parsed, unigrams, bigrams, trigrams) and the bag of terms as lists.
_NGRAMS_TEMPLATE = r"""
WITH pieces AS (
    SELECT *, flatten([
        list_prepend(
            translate(piece, regexp_extract(piece, '[!?;:.,]+'), ''),
            string_split(regexp_extract(piece, '[!?;:.,]+'), ''))
        FOR piece IN string_split(unslashed, ' ')]) AS pieces
    FROM ({stages})
), tokens AS (
    SELECT *, list_filter(
        [translate(lower(piece), '#$%&*+<=>@^`~"\(){{}}', '') FOR piece IN pieces],
        lambda token: token <> '') AS parsed
    FROM pieces
), runs AS (
    SELECT *,
        [run[1] || '_' || run[2] FOR run IN list_zip(parsed, parsed[2:], true)] AS pairs,
        [run[1] || '_' || run[2] || '_' || run[3]
            FOR run IN list_zip(parsed, parsed[2:], parsed[3:], true)] AS triples
    FROM tokens
)
SELECT *,
    [gram FOR gram IN parsed IF NOT regexp_matches(gram, '[!?;:.,]')] AS unigrams,
    [gram FOR gram IN pairs IF NOT regexp_matches(gram, '[!?;:.,]')] AS bigrams,
    [gram FOR gram IN triples IF NOT regexp_matches(gram, '[!?;:.,]')] AS trigrams,
    coalesce(parsed || unigrams || bigrams || trigrams, []) AS bag
FROM runs
"""
_SPACE = r"\t-\r\x85\p{Z}"
_STAGES_SQL = _STAGES_TEMPLATE.format(space=_SPACE, separators=_SPACE)
_RAW_STAGES_SQL = _STAGES_TEMPLATE.format(space=_SPACE, separators=" ")
_COMMENT_TEXTS = "WITH texts AS (SELECT *, body AS text FROM forum_comments)"

TEXT_VIEWS_SQL = _NGRAMS_TEMPLATE.format(stages=_STAGES_SQL)
COMMENT_VIEWS_SQL = f"{_COMMENT_TEXTS} FROM ({TEXT_VIEWS_SQL})"
JOINED_VIEWS_SQL = f"""
SELECT id,
    CASE WHEN text IS NOT NULL THEN array_to_string(parsed, ' ') END AS parsed,
    CASE WHEN text IS NOT NULL THEN array_to_string(unigrams, ' ') END AS unigrams,
    CASE WHEN text IS NOT NULL THEN array_to_string(bigrams, ' ') END AS bigrams,
    CASE WHEN text IS NOT NULL THEN array_to_string(trigrams, ' ') END AS trigrams
FROM ({TEXT_VIEWS_SQL})
"""


def text_cleaning_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each comment's text after each cleaning stage, for debugging tokenization.

    The stages are cumulative: ``spaced`` normalizes whitespace, ``unlinked`` removes URLs and
    brackets, and ``unslashed`` normalizes mentions.
    """
    comments = Archive(spark, folder).comments
    unescaped = text.unescape_line_breaks(F.col("body"))
    return (
        comments.withColumn("spaced", text.flatten_whitespace(unescaped))
        .withColumn("unlinked", text.strip_links(F.col("spaced")))
        .withColumn("unslashed", text.normalize_mentions(F.col("unlinked")))
        .select("id", "spaced", "unlinked", "unslashed")
    )


TEXT_CLEANING_STAGES_SQL = f"""
{_COMMENT_TEXTS} SELECT id, spaced, unlinked, unslashed FROM ({_STAGES_SQL})
"""


def sanitize_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed text, unigrams, bigrams and trigrams for every comment row."""
    return sanitize(Archive(spark, folder).comments).select("id", *VIEWS)


SANITIZE_COMMENTS_SQL = f"{_COMMENT_TEXTS} {JOINED_VIEWS_SQL}"


def term_bag(spark: SparkSession, folder: str) -> DataFrame:
    """Build each comment row's bag of terms, used for the models' term-count features."""
    return _build_term_bags(Archive(spark, folder).comments, DEFAULT_TEXT)


TERM_BAG_SQL = f"""
SELECT id, array_to_string(bag, ' ') AS terms, len(bag) AS n_terms FROM ({COMMENT_VIEWS_SQL})
"""


def term_bag_raw_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Build bags of terms for models trained with line breaks and tabs left inside tokens."""
    return _build_term_bags(
        Archive(spark, folder).comments, TextOptions(raw_whitespace=True)
    )


TERM_BAG_RAW_WHITESPACE_SQL = f"""
{_COMMENT_TEXTS}, bags AS (
    SELECT id, regexp_extract_all(array_to_string(bag, ' '), '[^{_SPACE}]+') AS entries
    FROM ({_NGRAMS_TEMPLATE.format(stages=_RAW_STAGES_SQL)})
)
SELECT id, array_to_string(entries, ' ') AS terms, len(entries) AS n_terms FROM bags
"""


def corpus_ngram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the unigrams, bigrams and trigrams that appear in at least 10 comment rows."""
    return ngrams.ngram_counts(Archive(spark, folder).comment_scan)


CORPUS_NGRAM_COUNTS_SQL = f"""
WITH views AS MATERIALIZED (SELECT *, row_number() OVER () AS doc FROM ({COMMENT_VIEWS_SQL})),
entries AS (
    SELECT doc, 1 AS gram_size, unnest(unigrams) AS gram FROM views
    UNION ALL SELECT doc, 2, unnest(bigrams) FROM views
    UNION ALL SELECT doc, 3, unnest(trigrams) FROM views
)
SELECT gram_size, gram, count(DISTINCT doc) AS doc_freq, count(*) AS occurrences
FROM entries GROUP BY ALL HAVING doc_freq >= 10
"""


def trending_ngrams_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top 20 n-grams by month-over-month lift, to explain sentiment shifts."""
    return ngrams.trending_ngrams(Archive(spark, folder).comment_scan)


TRENDING_NGRAMS_BY_MONTH_SQL = f"""
WITH dated AS (
    SELECT date_trunc('month', make_timestamp_ms(created_utc * 1000)) AS start,
        list_distinct(unigrams || bigrams || trigrams) AS grams
    FROM ({COMMENT_VIEWS_SQL}) WHERE created_utc IS NOT NULL
), sizes AS (SELECT start, count(*) AS size FROM dated GROUP BY start),
counts AS (
    SELECT start, gram, count(*) AS doc_freq
    FROM (SELECT start, unnest(grams) AS gram FROM dated) GROUP BY ALL
), candidates AS (
    SELECT now.start, now.gram, now.doc_freq, coalesce(earlier.doc_freq, 0) AS prev_doc_freq,
        now.doc_freq / (prev_doc_freq + 1) AS rise
    FROM counts now LEFT JOIN counts earlier
        ON earlier.gram = now.gram AND earlier.start + INTERVAL 1 MONTH = now.start
    WHERE now.doc_freq >= 10
)
SELECT strftime(c.start, '%Y-%m') AS month,
    row_number() OVER (PARTITION BY c.start ORDER BY rise DESC, doc_freq DESC, gram) AS place,
    gram, doc_freq, prev_doc_freq, rise * earlier.size / now.size AS lift
FROM candidates c
JOIN sizes now ON now.start = c.start
JOIN sizes earlier ON earlier.start + INTERVAL 1 MONTH = c.start
QUALIFY place <= 20
"""


def _build_term_bags(comments: DataFrame, options: TextOptions) -> DataFrame:
    term_bags = with_terms(with_clean_text(comments, "body", options), options)
    term_count = F.size("terms").cast("bigint")
    return term_bags.select(
        "id", F.array_join("terms", " ").alias("terms"), term_count.alias("n_terms")
    )
