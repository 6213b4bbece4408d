"""Repeatable hash splits and folds.

A row's place in a split depends only on its key, never on partitioning, row
order or repeated rows, and the same rule is easy to state in any SQL engine:
``u = first 8 hex digits of md5(seed || ':' || key) / 2**32``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from classkit import presets


def _hex8_value(seed_text: str, key: Column) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed_text}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def unit_hash(key: Column, seed: int | str = presets.SPLIT_SEED) -> Column:
    """A number in [0, 1) fixed by the key and the seed."""
    return _hex8_value(str(seed), key) / F.lit(4294967296.0)


def split_label(key: Column, seed: int | str = presets.SPLIT_SEED,
                train_fraction: float = presets.TRAIN_FRACTION) -> Column:
    """``'train'`` when ``unit_hash(key) < train_fraction``, else ``'test'``."""
    return F.when(unit_hash(key, seed) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


def fold_index(key: Column, folds: int, salt: str = presets.FOLD_SALT,
               seed: int | str = presets.SPLIT_SEED) -> Column:
    """Fold 0..folds-1 from a hash salted differently from the split."""
    return F.pmod(_hex8_value(f"{salt}{seed}", key), F.lit(folds)).cast("int")
