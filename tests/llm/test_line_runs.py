import random
from collections import defaultdict

from tributary.llm.line_runs import SPACE, LineRuns, long_lines, without_common_lines

from .tables import DOCS, documents

LONG = "This line has well over forty characters, number "


def slow(rows, least_chars=40, least_documents=5):
    """Every document's line counts and remaining text, worked out line by line."""
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= least_chars:
                holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(holders[key(x)]) < least_documents or max(holders[key(x)]) == doc]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def test_equals_brute_force(spark):
    draw = random.Random(3)
    line = lambda: draw.choice(["", " ", "short", "É" * 40, "é" * 40, "é" * 39, *(LONG + str(i) for i in range(12)), (LONG + "3").upper() + "\t\r"])
    rows = [(i, "\n".join(line() for _ in range(draw.randrange(6)))) for i in range(150)]
    rows += [(7, rows[7][1]), (500, None), (501, ""), (502, "\n" + LONG + "77\n" + "word " * 100_000), (None, LONG + "1"), (None, LONG + "2")]
    rows += [(503, LONG + "repeated row")] * 6 + [(i, LONG + "in four") for i in range(510, 514)] + [(-1, " " + LONG + "5")]
    table = spark.createDataFrame([(d, t, 1, "x", 2, "p") for d, t in rows], DOCS).repartition(5)
    for batches in (1, 4, 7):
        got = sorted((tuple(r) for r in without_common_lines(table, batches=batches).collect()), key=str)
        assert got == slow(rows)
    assert without_common_lines(table.limit(0)).collect() == []


def test_settled_lines_stay_out_of_later_runs(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path / "runs"), least_documents=2, runs_per_level=3)
    for first in (20, 10, 0):
        runs.add(long_lines(documents(spark, [LONG + "a", LONG + "a", LONG + f"only {first}"], first)))
    assert [len(level) for level in runs.levels] == [0, 1]
    assert sorted((r.documents, r.keeper) for r in spark.read.parquet(runs.levels[1][0]).collect()) == [(1, 2), (1, 12), (1, 22), (2, 21)]
    runs.add(long_lines(documents(spark, [LONG + "a"], 90)))  # a later document takes the line over
    assert [(r.documents, r.keeper) for r in runs.common_lines().collect()] == [(3, 90)]
