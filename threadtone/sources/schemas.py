"""Explicit schemas for all tables. Schemas are never inferred, and extra columns are ignored."""

COMMENTS = (
    "id string, link_id string, parent_id string, author string, author_flair_text string, "
    "body string, created_utc bigint, retrieved_on bigint, score bigint"
)
SUBMISSIONS = (
    "id string, title string, score bigint, created_utc bigint, retrieved_on bigint"
)
LABELS = "input_id string, stance string"
LINES = "file_name string, line_no bigint, line string"
TERM_WEIGHTS = "term string, sd double, pos_weight double, neg_weight double"
OUTLINES = "vertex_id bigint, region string, ring_id bigint, lon double, lat double"
TEXT_VIEWS = (
    "id string, parsed string, unigrams string, bigrams string, trigrams string"
)
SCORED = (
    "comment_id string, link_id string, state string, created_utc bigint, title string, "
    "c_score bigint, s_score bigint, pos int, neg int"
)

# Metric columns that follow the grouping keys in an aggregate table, without and with rates.
COUNTS = "n bigint, n_pos bigint, n_neg bigint"
COUNTS_AND_RATES = f"{COUNTS}, pos double, neg double"
