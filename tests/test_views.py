"""Dump-line validation, view rows and their ordering."""

from __future__ import annotations

import os
from geomood.operators.features import posts_from_features, posts_to_json

# Made-up dump lines for the test, one per case.
LINES = [
    '{"total_rows":9,"offset":0,"rows":[',
    '{"id":"1","key":["2024-01-01T08:00:00.000Z"],"value":{"id":1,"location":[-37.8,144.9],"text":"ok &amp; fine"}},',
    '{"id":"2","key":["2024-01-01T09:30:00.000Z"],"value":{"location":[0,0],"text":"x","tokens":["seed"],"sentiment":"0.5"}},\r',
    '{"id":3,"key":["2024-01-01T09:30:00.000Z"],"value":{"location":[1,2],"text":"numeric id"}},',
    "{'id':'4','key':['2024-01-01T09:30:00.000Z'],'value':{'location':[1,2],'text':'single'}},",
    '{"id":"5","key":["2024-01-01T09:30:00.000Z"],"value":{"location":[1,2],"te',
    '{"id":"6","key":["yesterday"],"value":{"location":[1,2],"text":"t"}},',
    '{"id":"7","key":["2024-01-01T09:30:00.000Z"],"value":{"location":[1],"text":"t"}},',
    '{"id":"8","key":["2024-01-01T09:30:00.000Z"],"value":{"location":[1,2]}},',
    '{"id":"9","key":["2024-01-01T09:30:00.000Z"],"value":{"location":[1,2],"text":"t","tokens":null}},',
    '{"id":"10","key":["2024-01-01T09:30:00.000Z"],"value":{"location":[1,2],"text":"t","tokens":"a, b"}},',
    '{"id":"11","key":["2024-01-01T09:30:00.000Z"],"value":{"location":[1,2],"text":"t","sentiment":"high"}},',
    '{"id":"12","key":["2024-01-01T09:30:00.000Z"],"value":{"location":[1,2],"text":""}}',
    ']',
    '}',
]


def _lines(spark):
    return spark.createDataFrame([("d.json", i, line) for i, line in enumerate(LINES)],
                                 "dump string, line_no bigint, line string")


def test_view_by_timestamp_order_matches_sort(spark, data_root):
    from geomood.plans.status_reports import view_by_timestamp
    got = view_by_timestamp(spark, f"{data_root}/odd").toPandas()
    assert list(got.seq) == sorted(got.seq) or sorted(got.seq) == list(range(1, len(got) + 1))
    assert sorted(got.seq) == list(range(1, len(got) + 1))
    got = got.sort_values("seq")
    keys = [(k[0] is not None, k[0] or "", int(v["id"])) for k, v in zip(got.key, got.value)]
    assert keys == sorted(keys)


def test_dump_reader_numbers_lines_across_splits(spark, workdir):
    from geomood.sources.raw import read_view_dumps
    # A made-up dump: CRLF endings, empty lines and a last line without a terminator.
    lines = [f'{{"id":"{i}","key":["2024-01-01T00:00:00Z"]}},' if i % 7 else "" for i in range(401)]
    body = "\r\n".join(lines[:200]) + "\n" + "\n".join(lines[200:])
    with open(f"{workdir}/dump_a.json", "w", encoding="utf-8") as fh:
        fh.write(body)
    with open(f"{workdir}/dump_b.json", "w", encoding="utf-8") as fh:
        fh.write("{\n]\n}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = {(r.dump, r.line_no): r.line for r in read_view_dumps(spark, workdir).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {("dump_a.json", i): line for i, line in enumerate(lines)}
    want.update({("dump_b.json", 0): "{", ("dump_b.json", 1): "]", ("dump_b.json", 2): "}"})
    assert got == want


def test_dumps_of_one_name_are_numbered_apart(spark, workdir):
    from geomood.sources.raw import read_view_dumps
    for folder in ("a", "b"):
        os.makedirs(f"{workdir}/{folder}")
        with open(f"{workdir}/{folder}/dump.json", "w", encoding="utf-8") as fh:
            fh.write(f"{folder}0\n{folder}1\n")
    got = sorted((r.line, r.line_no, r.dump) for r in read_view_dumps(spark, f"{workdir}/*").collect())
    assert got == [(f"{folder}{at}", at, "dump.json") for folder in ("a", "b") for at in (0, 1)]
