"""Bounded samples of labelled documents for training small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.frames import held_out


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int,
                    text_col: str = "text") -> tuple[DataFrame, float]:
    """Up to ``per_class`` documents of either label (``text``, ``label``), and the share of label 1.

    Held-out documents and those without text or label are never taken.  Which ones are taken depends on
    a hash of ``doc_id`` alone, so a repeated run learns from the same rows.  The sample's ids are the
    only rows broadcast; the share is counted over all labelled rows.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col(label_col).isin(0, 1)).select("doc_id", F.col(label_col).cast("int").alias("label"))
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = known.where("label = 1").orderBy(*order).limit(per_class).unionAll(known.where("label = 0").orderBy(*order).limit(per_class))
    rows = docs.select("doc_id", F.col(text_col).alias("text")).where("text is not null").join(F.broadcast(chosen), "doc_id")
    return rows.select("text", "label"), counts.get(1, 0) / max(1, sum(counts.values()))
