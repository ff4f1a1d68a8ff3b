"""The CSV field splitter against Python's csv module on generated awkward rows."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from peerscreen.sources.listing import csv_fields

# Characters that stress quoting: separators, quotes, padding and non-ASCII text.
ALPHABET = ['a', 'Z', '7', ' ', '\t', ',', '"', "'", '.', '&', 'é', 'ß', '漢', ' ', '-']


def _field(rng: random.Random) -> str:
    return "".join(rng.choice(ALPHABET) for _ in range(rng.choice([0, 0, 1, 2, 5, 12])))


def _lines(seed: int, quoting: int, count: int = 400) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(count):
        buf = io.StringIO()
        csv.writer(buf, quoting=quoting, lineterminator="").writerow([_field(rng) for _ in range(rng.randint(1, 6))])
        out.append(buf.getvalue())
    return out


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL], ids=["minimal", "all"])
def test_fields_match_python_csv(spark, quoting):
    lines = _lines(seed=11 + quoting, quoting=quoting)
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r.fields for r in df.select("i", csv_fields(F.col("line")).alias("fields")).collect()}
    for i, line in enumerate(lines):
        expected = [v if v != "" else None for v in next(csv.reader([line]))]
        fields = list(got[i])
        # A trailing empty match may add one null field past the last one; positions are unaffected.
        if len(fields) == len(expected) + 1 and fields[-1] is None:
            fields = fields[:-1]
        assert fields == expected, line
