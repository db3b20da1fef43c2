"""Topics learned from the comments' words, and the sentiment within each.

A single comment is too short to show a topic, so the word counts of a story's comments are pooled
into one document. Stories are then grouped by their strongest topic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtone.functions.draws import DEFAULT_SEED
from threadtone.functions.text import split_tokens
from threadtone.learning.fitting import materialize_features
from threadtone.operators.joins import skew_safe_join
from threadtone.operators.ngrams import MIN_SUPPORT
from threadtone.operators.ranking import top_per_group
from threadtone.operators.tallies import rates_by, tally_by_story
from threadtone.operators.text import explode_entries, with_clean_text
from threadtone.runtime import (
    materialize,
    materialize_table,
    create_small_dataframe,
    repartition_small_scan,
)

_WORD_PATTERN = r"\A\p{L}[\p{L}\p{M}-]+\z"


@dataclass(frozen=True)
class TopicSettings:
    """The choices behind a topic model.

    Attributes:
        topics: How many topics to learn.
        slots: Into how many slots all topical words are hashed, which bounds the model.
        min_support: The fewest comments that must use a word.
        min_clumping: How many times more often than by chance two uses of a word must fall into
            the same story. Everyday words score about 1, so no stop list is needed.
        passes: How often LDA goes over all stories.
        label_words: How many of its strongest words describe a topic.
        seed: Decides LDA's starting point.
    """

    topics: int = 10
    slots: int = 1 << 18
    min_support: int = MIN_SUPPORT
    min_clumping: float = 2.5
    passes: int = 10
    label_words: int = 5
    seed: int = DEFAULT_SEED


DEFAULT_TOPICS = TopicSettings()


def story_topics(
    facts: DataFrame, settings: TopicSettings = DEFAULT_TOPICS
) -> DataFrame:
    """Learn topics from the ``body`` and ``link_id`` of comments, and give each story one.

    The result has ``link_id``, ``topic`` and the topic's ``top_words``. Stories without any
    topical word are left out.
    """
    uses = materialize_table(_count_story_terms(facts))
    # Once stored, the few topical words have a known size, and spare the uses a shuffle.
    topical = materialize_table(_select_topical_words(uses, settings))
    uses = materialize_table(skew_safe_join(uses, topical, "term", "left_semi"))
    if uses.isEmpty():
        return create_small_dataframe(
            facts.sparkSession, [], "link_id string, topic int, top_words string"
        )

    features = repartition_small_scan(
        materialize_features(_story_vectors(uses, settings.slots))
    )
    lda = LDA(
        k=settings.topics,
        maxIter=settings.passes,
        subsamplingRate=1.0,
        learningOffset=1.0,
        seed=settings.seed,
    ).fit(features)
    topics = materialize(
        lda.transform(features)
        .select("link_id", vector_to_array("topicDistribution").alias("mixture"))
        .selectExpr(
            "link_id", "int(array_position(mixture, array_max(mixture)) - 1) AS topic"
        )
    )
    labels = _topic_labels(
        skew_safe_join(uses, topics, "link_id"), settings.label_words
    )
    return topics.join(F.broadcast(labels), "topic").select(
        "link_id", "topic", "top_words"
    )


def rates_by_topic(
    flagged: DataFrame, submissions: DataFrame, topics: DataFrame
) -> DataFrame:
    """Rates per topic and ``month``. Stories missing from ``topics`` form the null topic."""
    tallies = tally_by_story(flagged, submissions, "month")
    assigned = skew_safe_join(tallies, topics, "link_id", "left")
    return rates_by(assigned, "topic", "top_words", "month")


def _count_story_terms(facts: DataFrame) -> DataFrame:
    """Per ``link_id`` and alphabetic ``term``, the number of comments that use it."""
    tokens = F.array_distinct(split_tokens(F.col("clean_text"))).alias("terms")
    return (
        explode_entries(
            with_clean_text(facts).select("link_id", tokens), "terms", "term"
        )
        .filter(F.col("term").rlike(_WORD_PATTERN))
        .groupBy("link_id", "term")
        .agg(F.count("*").alias("uses"))
    )


def _select_topical_words(uses: DataFrame, settings: TopicSettings) -> DataFrame:
    """All words that clump in stories, by the Potthoff-Whittinghill statistic.

    Most words are used once in a story and meet no other use there, so they stay out of the join.
    """
    sizes = materialize_table(uses.groupBy("link_id").agg(F.sum("uses").alias("size")))
    all_uses = sizes.agg(F.sum("size")).first()[0] or 0
    meetings = (
        skew_safe_join(uses.filter(F.col("uses") > 1), sizes, "link_id")
        .groupBy("term")
        .agg(F.expr("sum(uses / size * (uses - 1)) AS meetings"))
    )
    return (
        uses.filter(F.col("link_id").isNotNull())
        .groupBy("term")
        .agg(F.sum("uses").alias("doc_freq"))
        .filter(F.col("doc_freq") >= settings.min_support)
        .join(meetings, "term", "left")
        .fillna(0.0, ["meetings"])
        .filter(
            F.col("meetings") * all_uses >= settings.min_clumping * F.pow("doc_freq", 2)
        )
        .select("term")
    )


def _story_vectors(uses: DataFrame, slots: int) -> DataFrame:
    """Each story's hashed words, with one dimension for each slot that any word falls into.

    Damped counts keep a huge story from deciding every topic.
    """
    hashed = uses.withColumn("slot", F.pmod(F.hash("term"), F.lit(slots)))
    used = np.sort(hashed.select("slot").distinct().toArrow()["slot"].to_numpy())

    @F.arrow_udf(VectorUDT())
    def sparse_vectors(own_slots: pa.Array, values: pa.Array) -> pa.Array:
        header = np.zeros(len(values), np.int8), np.full(
            len(values), len(used), np.int32
        )
        positions = np.searchsorted(used, own_slots.values.to_numpy()).astype(np.int32)
        indices = pa.ListArray.from_arrays(own_slots.offsets, positions)
        names = ["type", "size", "indices", "values"]
        return pa.StructArray.from_arrays([*header, indices, values], names)

    return (
        hashed.groupBy("link_id", "slot")
        .agg((1 + F.log2(F.sum("uses"))).alias("weight"))
        .groupBy("link_id")
        .agg(F.sort_array(F.collect_list(F.struct("slot", "weight"))).alias("slots"))
        .select(
            "link_id", sparse_vectors("slots.slot", "slots.weight").alias("features")
        )
    )


def _topic_labels(uses: DataFrame, words: int) -> DataFrame:
    """A word describes a ``topic`` if it is frequent there and most of its uses belong there."""
    strength = F.pow("uses", 2) / F.sum("uses").over(Window.partitionBy("term"))
    strengths = uses.groupBy("topic", "term").agg(F.sum("uses").alias("uses"))
    strengths = strengths.withColumn("strength", strength)
    strongest = top_per_group(
        strengths, ["topic"], [F.desc("strength"), F.asc("term")], words
    )
    ranked = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    return strongest.groupBy("topic").agg(F.array_join(ranked, " ").alias("top_words"))
