"""Identity of a document row for operators that must find it again after a shuffle.

A document is its id together with its text, so that rows with a repeated or
missing id are still judged each by their own text. Exact repeats of a row share
one judgement, which is right for every operator that looks at texts only.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ("_doc_id", "_text_hash")


def document_key(doc_id: str = "doc_id", text: str = "text") -> list[Column]:
    """The two key columns of a row, named as in ``KEY``."""
    return [F.col(doc_id).alias(KEY[0]), F.xxhash64(F.col(text)).alias(KEY[1])]


def join_keyed(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join two tables on the document key, null matching null; the key appears once."""
    renamed = right.withColumnsRenamed({key: f"{key}_right" for key in KEY})
    same = reduce(and_, (F.col(key).eqNullSafe(F.col(f"{key}_right")) for key in KEY))
    return left.join(renamed, same, how).drop(*(f"{key}_right" for key in KEY))
