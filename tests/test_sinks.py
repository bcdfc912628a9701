"""Round trips through the file sinks and the batch loader, in fresh scratch folders."""

from __future__ import annotations

import tempfile
from uuid import uuid4

import pytest

from cardlens.plans import periods
from cardlens.sources import score_files
from cardlens.sources.tables import identity_columns, transactions


TWO_TABLES = {"first": (("TransactionID",), "TransactionDT"), "second": (("TransactionID",), None)}


def _input(spark, folder, ids):
    for name in TWO_TABLES:
        rows = spark.createDataFrame([(i, i * 10) for i in ids], "TransactionID long, TransactionDT long")
        rows.unionByName(rows.limit(3)).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_score_files_with_any_name_are_read(spark):
    folder = tempfile.mkdtemp(prefix="cardlens-scores-")
    lines = {"_a_0.9512.csv": "1,0.25\n2,\n", ".b é_0.5.csv": "1,1e-05", "plain.csv": "", "c_0.75.csv": "".join(f"{i},0.5\n" for i in range(5000))}
    for name, text in lines.items():
        with open(f"{folder}/{name}", "w") as file:
            file.write("TransactionID,isFraud\n" + text)
    for size in (97, 64 << 20):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(score_files, "RANGE_BYTES", size)
            found = [tuple(r) for r in score_files.read_score_files(spark, folder).collect()]
        long = [r for r in found if r[0] == "c_0.75.csv"]
        assert sorted(r[1] for r in long) == list(range(5000)) and {r[2:] for r in long} == {(0.5, 0.75)}
        assert sorted((r for r in found if r not in long), key=str) == [
            (".b é_0.5.csv", 1, 1e-05, 0.5),
            ("_a_0.9512.csv", 1, 0.25, 0.9512),
            ("_a_0.9512.csv", 2, None, 0.9512),
        ]


def test_ingest_stores_one_schema_and_the_same_values(spark, tiny_dir):
    out = f"{tempfile.mkdtemp(prefix='cardlens-ingest-')}/tables"
    report = periods.ingest(spark, tiny_dir, out).toPandas().set_index(["split", "column_name"])
    stored = [spark.read.parquet(f"{out}/split-{n}") for n in (0, 1)]
    assert stored[0].schema == stored[1].schema
    assert report.loc[(0, "isFraud"), "stored_type"] == "tinyint" and report.loc[(1, "isFraud"), "max_value"] == 0
    before = transactions(spark, tiny_dir, None, identity_columns(spark, tiny_dir)).where("split = 0").toPandas().set_index("TransactionID")
    after = stored[0].toPandas().set_index("TransactionID").loc[before.index]
    for column in after.columns:
        old, new = before[column], after[column]
        assert (old.isna() == new.isna()).all() and report.loc[(0, column), "n_filled"] == old.notna().sum()
        old, new = old.dropna(), new.dropna()
        same = old == new if old.dtype == object else abs(old.astype(float) - new.astype(float)) <= 1e-6 * abs(old.astype(float))
        assert same.all(), column
