"""The hash tree of a table against one that is built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from contrail.llm import merkle_manifest
from contrail.llm.merkle_manifest import folded_root, leaf_digest, manifest

COLUMNS = "doc_id long, source string, lang string, n_chars int, text string, path string, top string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def top(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [sha(*digests[i : i + 2]) for i in range(0, len(digests), 2)]
    return digests[0]


def documents(spark, sizes: dict):
    rows = []
    for lang, size in sizes.items():
        first = len(rows)
        rows += [((first + i) * 7 % 1000, None if i % 5 == 0 else "src", lang, i or None, "é" * i, "x", "y") for i in range(size)]
    return rows, spark.createDataFrame(rows, COLUMNS).repartition(5)


@pytest.mark.parametrize("levels", [2, 10])
def test_every_row_leads_to_the_root(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    rows, docs = documents(spark, {"en": 37, None: 1, "de": 16, "": 2, "zz": 9, "é": 5})
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = {g: top([leaf(r) for r in sorted((r for r in rows if r[2] == g), key=lambda r: r[0])]) for g in langs}
    root = top([subroots[g] for g in langs])
    found = manifest(docs, keep=["lang"]).withColumn("again", folded_root(F.col("leaf"), F.col("path"))).collect()
    expected = {(r[0], leaf(r), subroots[r[2]], root, root) for r in rows}
    assert len(found) == len(rows)
    assert {(r.id, r.leaf, r.subroot, r.root, r.again) for r in found} == expected


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    _, docs = documents(spark, {"en": 20, "de": 3})
    text = F.when(F.col("doc_id") == 7, F.lit("other")).otherwise(F.col("text"))
    now = leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    listed = manifest(docs.withColumn("now", now), keep=["now"])
    wrong = listed.where(folded_root(F.col("now"), F.col("path")) != F.col("root"))
    assert [r.id for r in wrong.collect()] == [7]


def test_repeated_rows_null_ids_and_a_single_row(spark):
    row = (None, None, None, None, None, None, None)
    assert [r.root for r in manifest(spark.createDataFrame([row], COLUMNS)).collect()] == [leaf(row)]
    found = manifest(spark.createDataFrame([row] * 3, COLUMNS)).collect()
    assert [r.root for r in found] == [top([leaf(row)] * 3)] * 3


def test_an_empty_table_has_no_manifest(spark):
    assert manifest(spark.createDataFrame([], COLUMNS)).collect() == []
