"""Vocabulary fitted on the labelled comments, and its coverage of the archive."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.learning.fitting import prepare_examples
from threadtone.learning.vocabulary import (
    count_terms,
    coverage_by_month,
    fit_vocabulary,
    index_vocabulary,
    label_association,
)
from threadtone.plans.comments import LABELED_COMMENTS_SQL, UTC_MONTH_SQL
from threadtone.plans.text import COMMENT_VIEWS_SQL, TEXT_VIEWS_SQL
from threadtone.sources.archive import Archive

_LABELED_TERMS_SQL = f"""
WITH texts AS (
    SELECT positive, negative, body AS text, row_number() OVER () AS doc
    FROM ({LABELED_COMMENTS_SQL})
)
SELECT doc, positive, negative, term, count(*) AS n
FROM (SELECT doc, positive, negative, unnest(bag) AS term FROM ({TEXT_VIEWS_SQL})) GROUP BY ALL
"""


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the terms that occur in at least ten labelled comments."""
    archive = Archive(spark, folder)
    return fit_vocabulary(prepare_examples(archive.comments, archive.labels))


VOCABULARY_SQL = f"""
SELECT term, count(*) AS doc_freq, sum(n) AS term_count FROM ({_LABELED_TERMS_SQL})
GROUP BY term HAVING doc_freq >= 10 ORDER BY term_count DESC, term LIMIT 262144
"""


def count_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return sparse vocabulary term counts for each comment row."""
    return count_terms(
        Archive(spark, folder).comments, index_vocabulary(vocabulary(spark, folder))
    )


COUNT_VECTORS_SQL = f"""
WITH bags AS (SELECT id, bag, row_number() OVER () AS doc FROM ({COMMENT_VIEWS_SQL}))
SELECT id, term, count(*) AS n
FROM (SELECT doc, id, unnest(bag) AS term FROM bags) SEMI JOIN ({VOCABULARY_SQL}) USING (term)
GROUP BY doc, id, term
"""


def vocabulary_coverage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly vocabulary coverage, used to detect vocabulary drift."""
    vocabulary_index = index_vocabulary(vocabulary(spark, folder))
    return coverage_by_month(Archive(spark, folder).comments, vocabulary_index)


VOCABULARY_COVERAGE_BY_MONTH_SQL = f"""
WITH bags AS MATERIALIZED (
    SELECT {UTC_MONTH_SQL} AS month, bag, row_number() OVER () AS doc FROM ({COMMENT_VIEWS_SQL})
), hits AS (
    SELECT doc, count(*) AS known
    FROM (SELECT doc, unnest(bag) AS term FROM bags) SEMI JOIN ({VOCABULARY_SQL}) USING (term)
    GROUP BY doc
)
SELECT month, count(*) AS n, sum(len(bag)) AS n_terms, coalesce(sum(known), 0) AS known_terms,
    known_terms / nullif(n_terms, 0) AS coverage, count(*) - count(known) AS n_blind
FROM bags LEFT JOIN hits USING (doc) GROUP BY month
"""


def term_label_association(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each vocabulary term's association with the positive and negative manual labels."""
    archive = Archive(spark, folder)
    return label_association(prepare_examples(archive.comments, archive.labels))


TERM_LABEL_ASSOCIATION_SQL = f"""
WITH totals AS (
    SELECT unnest(['pos', 'neg']) AS polarity, count(*) AS n,
        unnest([sum(positive), sum(negative)]) AS n_target
    FROM ({LABELED_COMMENTS_SQL})
), holders AS (
    SELECT term, unnest(['pos', 'neg']) AS polarity, count(*) AS docs,
        unnest([sum(positive), sum(negative)]) AS a
    FROM ({_LABELED_TERMS_SQL}) SEMI JOIN ({VOCABULARY_SQL}) USING (term) GROUP BY term
), cells AS (
    SELECT polarity, term, n, a, docs - a AS b, n_target - a AS c, n - n_target - b AS d
    FROM holders JOIN totals USING (polarity)
)
SELECT polarity, term, a AS with_target, b AS without_target,
    n * (a * d - b * c) ** 2 / nullif((a + b) * (c + d) * (a + c) * (b + d), 0) AS chi_square,
    (a + 0.5e0) * (d + 0.5e0) / ((b + 0.5e0) * (c + 0.5e0)) AS odds_ratio
FROM cells
"""
