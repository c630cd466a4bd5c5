"""Slice predicates of the JDBC extract (no database is started here)."""

import pytest

from tablemirror.sources.jdbc import slice_predicates


def test_slices_cover_hash_buckets_and_null_keys():
    preds = slice_predicates("STD_OID", 4)
    assert len(preds) == 5
    assert preds[0] == "ABS(CAST(CHECKSUM(STD_OID) AS BIGINT)) % 4 = 0"
    assert preds[3].endswith("% 4 = 3")
    assert preds[-1] == "STD_OID IS NULL"


def test_custom_template_and_bad_count():
    assert slice_predicates("k", 2, "MOD({col}, {n}) = {i}")[:2] == ["MOD(k, 2) = 0", "MOD(k, 2) = 1"]
    with pytest.raises(ValueError):
        slice_predicates("k", 0)
