"""Selection of documents by expected quality grade, learnt from graded ratings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnicx.llm.frames import built_once, id_and_text, map_texts
from omnicx.llm.text_models import WordWeights, fit_ordinal, training_rows

TOP_GRADE = 2
SAMPLE_ROWS = 8_000
KEEP_FROM = 0.5


def graded(labels: DataFrame) -> DataFrame:
    """(doc_id, grade): 0 for junk, 1 for readable but abusive, 2 for readable and civil; null where unrated."""
    return labels.select("doc_id", F.expr("case when quality = 0 then 0 when toxic = 1 then 1 when quality = 1 then 2 end")
                         .alias("grade"))


def grade_documents(docs: DataFrame, grades: DataFrame, keep_from: float = KEEP_FROM, sample_rows: int = SAMPLE_ROWS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, expected_grade, top_grade_probability and kept (that probability is at least `keep_from`) per row.

    `grades` has doc_id and grade from 0 to 2; null grades and ids are left
    out, and an id graded twice counts once. The model is fitted on at most
    `sample_rows` graded documents; every row is scored on its whole text. A
    null text counts as empty. Without any graded document all rows are kept.
    Other columns are ignored; an empty table gives an empty result.
    """
    docs = id_and_text(docs, id_col, text_col)
    model = fit_ordinal(training_rows(docs, grades, sample_rows, False), TOP_GRADE, False)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(ids: list, texts: list[bytes]) -> dict[str, pa.Array]:
        words = built_once(shared.value, WordWeights)
        tails = shared.value.tails(np.array([words.score(t, t.split()) for t in texts]))
        return {"doc_id": pa.array(ids, pa.int64()), "expected_grade": pa.array(tails.sum(1)),
                "top_grade_probability": pa.array(tails[:, -1]), "kept": pa.array(tails[:, -1] >= keep_from)}

    return map_texts(docs, "doc_id long, expected_grade double, top_grade_probability double, kept boolean", rows)

