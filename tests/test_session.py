"""Intermediate tables live as long as the block that they are written in."""

import os

import pytest

from adpulse.session import checkpoint_root, intermediate_tables, materialise


def folders(spark):
    return {n.rsplit("-", 1)[0] for n in os.listdir(checkpoint_root(spark))}


def test_tables_are_deleted_at_the_end_of_their_block(spark):
    with intermediate_tables(spark) as keep:
        with intermediate_tables(spark) as keep_inner:
            inner = materialise(spark.range(5), "block-inner")
            handed_on = keep_inner(inner.where("id > 1"), "block-handed-on")
        assert "block-inner" not in folders(spark) and handed_on.count() == 3
        result = keep(handed_on.where("id > 2"), "block-result")
    assert "block-handed-on" not in folders(spark) and result.count() == 2
    assert materialise(result, "block-none").count() == 2 and "block-none" in folders(spark)


def test_tables_are_deleted_after_an_error(spark):
    with pytest.raises(ValueError), intermediate_tables(spark):
        materialise(spark.range(5), "block-error")
        raise ValueError
    assert "block-error" not in folders(spark)
