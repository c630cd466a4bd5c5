"""The dataset manifest against a tree built node by node."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tablemirror.llm import dataset_manifest as manifest

SCHEMA = "doc_id long, lang string, text string, _tree int, root int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root of a list of digests, and every one's siblings per level."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for low in under[i]:
                    paths[low].append((nodes[run[0] : i], nodes[i + 1 : run[-1] + 1]))
        nodes, under = [sha("".join(nodes[i] for i in run)) for run in runs], [[x for i in run for x in under[i]] for run in runs]
    return nodes[0], paths


def proved(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    digest = manifest.row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    out = manifest.prove(df.withColumn("leaf", digest), "leaf", "lang", "doc_id")
    columns = ["doc_id", "lang", "leaf", "subroot", "root"]
    return out.select(*columns, manifest.siblings_digest(F.col("path")).alias("proof"), manifest.folded(F.col("leaf"), F.col("path")).alias("folded"), manifest.folded(F.lit(sha("other")), F.col("path")).alias("other"))


def test_every_row_is_proved(spark):
    # made up for the test: trees of 1, 7, 9, 64, 65 and 130 leaves, a null language, null ids and repeated rows
    sizes = {"de": 1, "en": 130, "fr": 9, None: 7, "é": 64, "z": 65, "": 8, "a": 2, "b": 2}
    rows = [(None if i == 3 else i // 2 * 2 if i % 5 == 0 else i, lang, None if i % 7 == 0 else f"tëxt {i}" * (i % 3), 5, 6) for lang, n in sizes.items() for i in range(n)]
    rows += [rows[1], rows[1]]
    langs = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    groups = {lang: sorted(((r[0] is not None, r[0] or 0, leaf(*r[:3])) for r in rows if r[1] == lang)) for lang in langs}
    trees = {lang: tree([x[2] for x in g]) for lang, g in groups.items()}
    root, top = tree([trees[lang][0] for lang in langs])
    expected = []
    for lang, above in zip(langs, top):
        for (known, doc_id, digest), path in zip(groups[lang], trees[lang][1]):
            siblings = "".join("".join(before) + "".join(after) for before, after in path + above)
            expected.append((doc_id if known else None, lang, digest, trees[lang][0], root, sha(siblings), root))
    found = proved(spark, rows).collect()
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:7]) for r in found)
    assert all(r.other != r.root for r in found)


@pytest.mark.parametrize("rows", [[], [(1, "en", "one", 0, 0)]])
def test_small_tables(spark, rows):
    found = proved(spark, rows).collect()
    assert [(r.leaf, r.subroot, r.root, r.proof, r.folded) for r in found] == [(leaf(*r[:3]),) * 3 + (sha(""), leaf(*r[:3])) for r in rows]
