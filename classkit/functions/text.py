"""Mail text and path expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_MARKER = "TRAIN_"
# Greedy prefix, so the digits after the *last* marker are taken.
MAIL_ID_PATTERN = r".*TRAIN_([0-9]*)"


def has_mail_id(path: Column) -> Column:
    """True when the path holds the case-sensitive marker ``TRAIN_``."""
    return F.instr(path, ID_MARKER) > 0


def mail_id(path: Column) -> Column:
    """Digits right after the last ``TRAIN_``, as text with zeros kept.

    ``''`` when no digit follows the marker, null when there is no marker.
    """
    return F.when(has_mail_id(path), F.regexp_extract(path, MAIL_ID_PATTERN, 1))


def file_name(path: Column) -> Column:
    """The part of a path after its last ``/``; percent-escapes are left as they are."""
    return F.substring_index(path, "/", -1)


def content_digest(content: Column) -> Column:
    """SHA-256 of the text; equal digests stand for byte-equal contents."""
    return F.sha2(content, 256)
