"""Builders for small forum test datasets. All names, comments and malformed lines are synthetic."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from threadtone.model import SentimentModel
from threadtone.runtime import create_small_dataframe
from threadtone.sources import schemas
from threadtone.sources.archive import ARCHIVE_INTERCEPTS

HOUR = 3_600
DAY = 86_400
# 2018-01-01 at midnight, UTC.
BASE_TIMESTAMP = 1_514_764_800

# With these weights, "good" alone is classified as positive, "bad" as negative, "plain" as neither.
WEIGHTS = [
    {"term": term, "pos_weight": pos, "neg_weight": neg}
    for term, pos, neg in [
        ("good", 0.5, -0.125),
        ("bad", -0.125, 0.5),
        ("not_good", -2.0, 1.0),
        ("not_so_bad", 0.75, -1.5),
        ("!", 0.0625, 0.0625),
        ("été", 0.25, 0.25),
        ("1000.50", 0.125, 0.0),
    ]
]

_TABLES = {
    "forum_comments": schemas.COMMENTS,
    "submissions": schemas.SUBMISSIONS,
    "stance_labels": schemas.LABELS,
    "comment_lines": schemas.LINES,
    "submission_lines": schemas.LINES,
    "label_lines": schemas.LINES,
    "term_weights": "term string, pos_weight double, neg_weight double",
    "state_outlines": schemas.OUTLINES,
}
_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}


def comment(id, body="plain", **fields):
    defaults = {
        "link_id": "t3_s1",
        "parent_id": "t3_s1",
        "author": "ash",
        "created_utc": BASE_TIMESTAMP,
        "retrieved_on": BASE_TIMESTAMP,
        "score": 1,
    }
    return {"id": id, "body": body} | defaults | fields


def story(id, **fields):
    defaults = {
        "title": id,
        "score": 1,
        "created_utc": BASE_TIMESTAMP,
        "retrieved_on": BASE_TIMESTAMP,
    }
    return {"id": id} | defaults | fields


def make_comments_df(spark, *rows):
    return create_small_dataframe(spark, rows, schemas.COMMENTS)


def make_stories_df(spark, *rows):
    return create_small_dataframe(spark, rows, schemas.SUBMISSIONS)


def make_labels_df(spark, *pairs):
    return create_small_dataframe(
        spark,
        ({"input_id": input_id, "stance": stance} for input_id, stance in pairs),
        schemas.LABELS,
    )


def make_toy_model(spark, **overrides):
    weights_df = create_small_dataframe(spark, WEIGHTS, schemas.TERM_WEIGHTS)
    return SentimentModel(
        **{"weights": weights_df, "intercepts": ARCHIVE_INTERCEPTS} | overrides
    )


def make_separable_dataset(size=180):
    """Return comments and label pairs where a single word determines each label."""
    word_labels = [("good", "1"), ("bad", "-1"), ("plain", "0")]
    comments = [
        comment(
            f"c{i}",
            f"a {word_labels[i % 3][0]} day",
            created_utc=BASE_TIMESTAMP + i * DAY,
        )
        for i in range(size)
    ]
    return comments, [(f"c{i}", word_labels[i % 3][1]) for i in range(size)]


def write_parquet(path: Path, rows, schema: str):
    fields = (column.split() for column in schema.split(", "))
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema), path)


def write_archive(folder: Path, **tables) -> str:
    """Write an archive with the toy weights, minimal state outlines, and the given rows."""
    outlines = [
        {
            "vertex_id": i,
            "region": region,
            "ring_id": i // 2,
            "lon": -90.0 - i,
            "lat": 30.0 + i,
        }
        for i, region in enumerate(
            ["texas", "texas", "new york", "utah", "Ohio", "atlantis"]
        )
    ]
    tables = {"term_weights": WEIGHTS, "state_outlines": outlines} | tables
    for name, schema in _TABLES.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def write_edge_case_archive(folder: Path, seed: int = 1) -> str:
    """Write an archive sampled from a few edge-case values, with many nulls, ties and cycles."""
    rng = random.Random(seed)
    words = [
        *"good bad plain not so not_good GOOD! bad, ÉTÉ 1,000.50 U.S.A. ?!... 🙂 ｚ #".split(),
        *[
            "not good",
            "not so bad",
            "[good](https://x.example/a).",
            "/r/bad",
            "a/b",
            "/s",
        ],
        *["good\nbad", "+\\n+", "\t", "\u00a0", "good.\r\nplain", "&GT;", "\\S"],
    ]
    day_offsets = [-17_533, 0, 1, 2, 9, 30, 31, 32, 95, 200, 363, 364, 365]
    second_offsets = [0, 0, 1, 1_800, 1_801, 3_601, DAY - 1]

    def maybe_null(value):
        return None if rng.random() < 0.07 else value

    def random_timestamp():
        return maybe_null(
            BASE_TIMESTAMP + rng.choice(day_offsets) * DAY + rng.choice(second_offsets)
        )

    def random_body():
        marker = rng.choice(["&gt; ", "\\s "] + [""] * 14)
        return maybe_null(marker + " ".join(rng.choices(words, k=rng.randrange(7))))

    def random_comment(num_ids):
        parent_id = rng.choice(
            ["t3_s1", "t3_", "x"] + [f"t1_c{rng.randrange(num_ids)}"] * 6
        )
        link_id = rng.choice(
            ["t3", "XX_s2", "t3_s1"] + [f"t3_s{rng.randrange(20)}"] * 4
        )
        return comment(
            f"c{rng.randrange(num_ids)}",
            random_body(),
            link_id=maybe_null(link_id),
            parent_id=maybe_null(parent_id),
            author=maybe_null(
                rng.choice(["ash", "Ash", "", "[deleted]", f"u{rng.randrange(30)}"])
            ),
            author_flair_text=rng.choice(
                [None, "", "texas", " Ohio", "Ohio", "Texas", "Alaska"]
            ),
            created_utc=random_timestamp(),
            retrieved_on=random_timestamp(),
            score=maybe_null(rng.choice([-3, 0, 1, 1, 1, 2, 40, 2**40])),
        )

    def random_story(num_ids):
        titles = [
            "",
            "null",
            " padded ",
            'a, "b"\nc',
            "good",
            "bad &gt;",
            f"t{rng.randrange(30)}",
        ]
        return story(
            rng.choice([""] + [f"s{rng.randrange(num_ids)}"] * 15),
            title=maybe_null(rng.choice(titles)),
            score=maybe_null(rng.randrange(-1, 4)),
            created_utc=random_timestamp(),
            retrieved_on=random_timestamp(),
        )

    def make_line_rows(file_name, lines):
        return [
            {"file_name": file_name, "line_no": i, "line": line}
            for i, line in enumerate(lines, 1)
        ]

    comments = [random_comment(250) for _ in range(400)]
    stances = [
        "1",
        "-1",
        "0",
        "-99",
        "+1",
        "-01",
        " 1 ",
        "1.0",
        "",
        "x",
        None,
        "1",
        "-1",
    ]
    malformed_lines = [
        "",
        "  ",
        "null",
        "[]",
        '{"id": "cut',
        "{}",
        '{"id": 7, "score": "-4", "body": true}',
    ]
    raw_comments = [json.dumps(random_comment(300)) for _ in range(150)]
    raw_stories = [json.dumps(random_story(20)) for _ in range(20)]
    return write_archive(
        folder,
        forum_comments=comments + comments[:20],
        submissions=[random_story(16) for _ in range(30)],
        stance_labels=[
            {
                "input_id": maybe_null(f"c{rng.randrange(270)}"),
                "stance": rng.choice(stances),
            }
            for _ in range(300)
        ],
        comment_lines=make_line_rows("c.json.bz2", malformed_lines + raw_comments),
        submission_lines=make_line_rows("s.json.bz2", malformed_lines + raw_stories),
        label_lines=make_line_rows(
            "a.csv", ["Input_id,stance", "c1,1", "", "c2", '"c3","-1"', ",", 'c"4,0']
        )
        + make_line_rows(
            "b.csv",
            ['"STANCE",rater,input_id', '" 1 ",r,c5', '"a, ""b""",,c6', "1,r,c7,x"],
        )
        + make_line_rows("c.csv", ["Input_id,stance,stance", "c8,1,1"]),
    )
