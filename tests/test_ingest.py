"""Tests for raw file ingestion. All input lines, including the malformed ones, are synthetic."""

import bz2
import json
from pathlib import Path

import pytest

from tests.checks import assert_rows, session_settings
from threadtone.jobs.ingest import (
    ingest_comments,
    ingest_labels,
    ingest_submissions,
    sanitize_dump,
)
from threadtone.sources import schemas
from threadtone.sources.screening import read_validated, rejected

MALFORMED_JSON_LINES = [
    '{"id":"a","body":"cut o',
    '{"id":"a"} trailing',
    '{"id":"a"}{"id":"b"}',
    '{"id":"a"},{"id":"b"}',
    '{"id":"a"}]}',
    '{"id":"x"}],"items":[{"id":"smuggled"}',
    '{"id":"x"}],"items":[{},{"id":"smuggled"}',
    '{"id":"a","body":01.5}',
    '{"id":"a","body":1.}',
    '{"id":"a",1.5:1.5}',
    '[{"id":"a"}]',
    "{'id':'a'}",
    '{"id":"a","score":NaN}',
    '{"id":"a","body":"\\x}',
    "null",
    '"text"',
    "<html>timeout</html>",
]


def write_files(folder: Path, files: dict[str, list[str]], line_end="\n") -> str:
    folder.mkdir()
    for name, lines in files.items():
        content = "".join(line + line_end for line in lines).encode()
        (folder / name).write_bytes(
            bz2.compress(content) if name.endswith(".bz2") else content
        )
    return str(folder)


def read_quarantined_lines(spark, folder, schema, file_format="parquet"):
    lines = rejected(read_validated(spark, str(folder), schema, file_format)).collect()
    return sorted((Path(file_name).name, line) for file_name, line in lines)


def test_comment_fields_are_decoded_and_typed(spark, tmp_path):
    lines = [
        r'{"body":" a\n\"b\" é &amp; ","id":"escapes","score":-3}',
        ' { "awards" : [{"id":"x","score":9}], "id" : "nested" }\r',
        '{"id":7,"body":true,"score":"-012"}',
        '{"id":"word","score":"hidden"}',
        '{"id":"fraction","score":1.0}',
        '{"id":"padded","score":" 5"}',
        '{"id":"plus","score":"+5"}',
        '{"id":"huge","score":9223372036854775808}',
        '{"id":"","score":9223372036854775807}',
    ]
    dump = write_files(tmp_path / "dump", {"a.json.bz2": lines, "b.json": lines[:1]})
    assert_rows(
        ingest_comments(spark, dump, str(tmp_path / "out")).select(
            "id", "body", "score"
        ),
        [
            *[("escapes", ' a\n"b" é &amp; ', -3)] * 2,
            ("7", "true", -12),
            ("", None, 2**63 - 1),
            *(
                (id, None, None)
                for id in ("nested", "word", "fraction", "padded", "plus", "huge")
            ),
        ],
    )


def test_numbers_in_text_fields_keep_their_source_text(spark, tmp_path):
    numbers = [
        "1.50",
        "1e3",
        "-0",
        "12e4567",
        "-0.0E+1",
        "123456789012345678901234567890",
    ]
    lines = [
        f'{{"id": {n} ,"x":[1.0,{{"y":2.0}}],"body":{n},"title":{n}}}' for n in numbers
    ]
    escaped_text = 'a \\": 1.50, b: 2.0} \\\\' * 20_000
    lines.append(f'{{"body":"{escaped_text}","title":"{escaped_text}","id":2.50}}')
    expected = [*zip(numbers, numbers), ("2.50", json.loads(f'"{escaped_text}"'))]
    dump = write_files(tmp_path / "dump", {"a.json": lines})
    assert_rows(
        ingest_comments(spark, dump, str(tmp_path / "c")).select("id", "body"), expected
    )
    stories = ingest_submissions(spark, dump, str(tmp_path / "s"))
    assert_rows(stories.select("id", "title"), expected)


def test_invalid_lines_are_quarantined_and_blank_lines_skipped(spark, tmp_path):
    invalid = [
        *MALFORMED_JSON_LINES,
        "{}",
        '{"id":null}',
        '{"ID":"a"}',
        '{"inner":{"id":"a"}}',
    ]
    dump = write_files(
        tmp_path / "dump", {"s.json.bz2": ['{"id":"ok"}', "", " \t", *invalid]}
    )
    staged = ingest_submissions(spark, dump, str(tmp_path / "out"))

    assert_rows(staged, [("ok", None, None, None, None)])
    expected = sorted(("s.json.bz2", line) for line in invalid)
    assert (
        read_quarantined_lines(spark, tmp_path / "out", schemas.SUBMISSIONS) == expected
    )
    with pytest.raises(FileExistsError):
        ingest_submissions(spark, dump, str(tmp_path / "out"))


def test_dump_is_sanitized_into_json_lines(spark, tmp_path):
    lines = [
        r'{"id":"a","body":"Red \"fox\".\nGo"}',
        '{"body":"#"}',
        "{}",
        *MALFORMED_JSON_LINES,
    ]
    dump = write_files(tmp_path / "dump", {"c.json": lines})
    assert_rows(
        sanitize_dump(spark, dump, str(tmp_path / "out")),
        [
            ("a", "red fox . go", "red fox go", "red_fox", ""),
            (None, "", "", "", ""),
            [None] * 5,
        ],
    )
    (output_file,) = (tmp_path / "out" / "status=accepted").glob("*.json")
    assert json.loads(output_file.read_text().splitlines()[0])["bigrams"] == "red_fox"
    quarantined = read_quarantined_lines(
        spark, tmp_path / "out", schemas.TEXT_VIEWS, "json"
    )
    assert [line for _, line in quarantined] == sorted(MALFORMED_JSON_LINES)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_each_label_file_is_parsed_with_its_own_header(spark, tmp_path, line_end):
    malformed = ["short", "a,1,long", '"open,1', 'in"side,1', '"a"b,1']
    well_formed = ["a,1", "a,1", "", ' b,""', "Input_id,stance"]
    files = {
        "plain.csv": ["\ufeffInput_id,stance", *well_formed, *malformed],
        "turned.csv": ['"STANCE",rater,input_id', '"x, ""y""",,"c"', " -1 ,r,"],
        "twice.csv": ["Input_id,stance,Stance", "d,1,1"],
        "lacking.csv": ["Input_id,label", "e,1"],
        "late.csv": ["", "Input_id,stance", "f,1"],
    }
    folder = write_files(tmp_path / "labels", files, line_end)
    assert_rows(
        ingest_labels(spark, folder, str(tmp_path / "out")),
        [
            *[("a", "1")] * 2,
            (" b", None),
            ("Input_id", "stance"),
            ("c", 'x, "y"'),
            (None, " -1 "),
        ],
    )
    expected = [("plain.csv", line) for line in malformed]
    for name in ("twice.csv", "lacking.csv", "late.csv"):
        expected += [(name, line) for line in files[name][1:]]
    assert read_quarantined_lines(spark, tmp_path / "out", schemas.LABELS) == sorted(
        expected
    )


def test_label_file_header_applies_across_partitions(spark, tmp_path):
    lines = ["tone,Input_id", *(f"1,c{i}" for i in range(2_000))]
    folder = write_files(tmp_path / "labels", {"big.csv": lines})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        labels = ingest_labels(
            spark, folder, str(tmp_path / "out"), stance_header="tone"
        )
    assert_rows(labels, [(f"c{i}", "1") for i in range(2_000)])
