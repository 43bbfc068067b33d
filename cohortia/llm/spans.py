"""Finding spans in texts and writing other text in their place."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_spans(docs: DataFrame, text_col: str, finder: Callable[[str], Iterator[tuple]], schema: str,
               id_col: str | None = None) -> DataFrame:
    """One row per tuple that ``finder`` yields for a text, with ``text_key``, a digest that copies of a text share.

    ``schema`` names the tuple's fields.  With ``id_col``, a column ``id`` says which row a span is from;
    without, spans of copies are returned once.
    """
    keys = [F.md5(F.encode(F.col(text_col), "utf-8")).alias("text_key")]
    keys += [F.col(id_col).alias("id")] if id_col else []
    rows = docs.select(*keys, F.col(text_col).cast("string").alias("text")).where("text IS NOT NULL")
    head = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema[:-1]) if len(keys) > 1 else "text_key string"
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, found = [], []
            for i, text in enumerate(batch.column(batch.num_columns - 1)):
                for span in finder(text.as_py()):
                    at.append(i)
                    found.append(dict(zip(names, span)))
            if found:
                index = pa.array(at)
                spans = pa.RecordBatch.from_pylist(found)
                yield pa.RecordBatch.from_arrays([*(c.take(index) for c in batch.columns[:-1]), *spans.columns],
                                                 [*batch.schema.names[:-1], *names])

    spans = rows.mapInArrow(run, f"{head}, {schema}")
    return spans if id_col else spans.distinct()


def replace_spans(docs: DataFrame, spans: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans(text_key, start, end, new)`` written into the text column; the rest stays as it is.

    Spans of a text must not overlap; offsets count characters from 0.
    """
    edits = (spans.select("text_key", F.struct(F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"), "new").alias("span")).distinct()
             .groupBy("text_key").agg(F.array_sort(F.collect_list("span")).alias("spans")))
    rows = docs.select(F.struct("*").alias("row"), F.md5(F.encode(F.col(text_col), "utf-8")).alias("text_key"))
    text = F.col("row")[text_col]
    before = F.expr("transform(spans, (s, i) -> named_struct('from', if(i = 0, 0, element_at(spans, i).end), 's', s))")
    pieces = F.transform(before, lambda p: F.concat(
        F.substring(text, p["from"] + 1, p["s"]["start"] - p["from"]), p["s"]["new"]))
    rest = F.substring(text, F.element_at("spans", -1)["end"] + 1, F.length(text))
    edited = F.when(F.col("spans").isNull(), text).otherwise(F.concat(F.array_join(pieces, ""), rest))
    joined = rows.join(edits, "text_key", "left")
    return joined.select(*((edited if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns))
