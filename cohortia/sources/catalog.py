"""Segment catalogue, match model and topic description lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortia.functions.formats import fixed_decimals

_SEGMENT_SCHEMA = "classId: string, className: string, keyWords: array<string>"
# A topic line carries a JSON integer id; a quoted or fractional id does not parse as one.
_MATCH_SCHEMA = "id: long, segmentMap: array<map<string,double>>, topicMap: array<map<string,double>>"
_INTEGER = r"\A-?[0-9]+\z"


def _parse_line(line: F.Column, schema: str, options: dict) -> F.Column:
    """The object that makes up the whole of ``line``, or null.

    The parser ignores what follows a complete value, so the line is read as the first element of a list
    whose second element is a mark: any other text in the line breaks the list or makes it longer.
    """
    marked = F.from_json(F.concat(F.lit("["), line, F.lit(',{"_end":1}]')), f"array<struct<{schema}, _end: int>>", options)
    whole = (F.size(marked) == 2) & F.get(marked, 1)["_end"].isNotNull() & F.get(marked, 0)["_end"].isNull()
    return F.when(F.coalesce(whole, F.lit(False)), F.get(marked, 0))


def _parse_segments(lines: DataFrame) -> DataFrame:
    parsed = _parse_line(F.col("line"), _SEGMENT_SCHEMA, {"allowUnquotedFieldNames": "true"})
    return lines.withColumn("_p", parsed).withColumn(
        "reason",
        F.when(F.trim(F.col("line")) == "", F.lit("blank"))
        .when(F.col("_p").isNull() | (F.col("_p.classId").isNull() & F.col("_p.className").isNull()
                                      & F.col("_p.keyWords").isNull()), F.lit("unparseable"))
        .when(~F.coalesce(F.col("_p.classId").rlike(_INTEGER), F.lit(False)) | F.col("_p.classId").try_cast("long").isNull(), F.lit("bad_class_id"))
        .when(F.coalesce(F.size("_p.keyWords"), F.lit(-1)) <= 0, F.lit("empty_keywords")),
    )


def segment_catalog_parse(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(segments, rejected)`` from catalogue lines ``(line_no, line)``.

    Field names may be unquoted; ``classId`` may be a number or a digit string.  Each keyword is
    split at every comma (no trimming, repeats and case kept).  Blank, unparseable, id-less and
    empty-list lines are rejected, and so are later lines repeating an accepted id.
    """
    parsed = _parse_segments(lines)
    ok = parsed.filter(F.col("reason").isNull()).select(
        "line_no", "line",
        F.col("_p.classId").cast("long").alias("segment_id"),
        F.col("_p.className").alias("name"),
        F.flatten(F.transform("_p.keyWords", lambda k: F.split(F.coalesce(k, F.lit("")), ",", -1))).alias("keywords"),
    )
    first = ok.groupBy("segment_id").agg(F.min("line_no").alias("line_no"))
    segments = ok.join(first, ["segment_id", "line_no"], "left_semi")
    repeated = ok.join(first, ["segment_id", "line_no"], "left_anti").select(
        "line_no", "line", F.lit("duplicate_id").alias("reason"))
    rejected = parsed.filter(F.col("reason").isNotNull()).select("line_no", "line", "reason").unionByName(repeated)
    return segments.select("segment_id", "name", "keywords"), rejected


def segment_catalog_load(lines: DataFrame) -> DataFrame:
    """Valid segments ``(segment_id, name, keywords)``."""
    return segment_catalog_parse(lines)[0]


def _parse_match_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_p", _parse_line(F.col("line"), _MATCH_SCHEMA, {}))


def match_model_parse(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(best, skipped)``: each topic's first ``segmentMap`` entry, and the count of skipped lines.

    Topic lines are JSON objects with an integer ``id`` and a ``segmentMap`` list; everything else
    (segment lines, malformed and blank lines, ids out of range) is skipped.  A repeated topic id keeps its lowest
    line number; an empty list gives a null segment.
    """
    parsed = _parse_match_lines(lines)
    head = F.get("_p.segmentMap", F.lit(0))
    segment = F.get(F.map_keys(head), F.lit(0)).try_cast("long")
    readable = (F.size("_p.segmentMap") == 0) | segment.isNotNull()
    is_topic = F.col("_p.id").try_cast("int").isNotNull() & F.col("_p.segmentMap").isNotNull() & readable
    topics = parsed.filter(F.coalesce(is_topic, F.lit(False)))
    entries = topics.select(
        "line_no",
        F.col("_p.id").try_cast("int").alias("topic_id"),
        segment.alias("segment_id"), F.get(F.map_values(head), F.lit(0)).alias("score"),
    )
    best = entries.groupBy("topic_id").agg(
        F.min_by(F.struct("segment_id", "score"), F.col("line_no")).alias("_b")
    ).select("topic_id", "_b.segment_id", "_b.score")
    skipped = parsed.agg(F.count_if(~F.coalesce(is_topic, F.lit(False))).alias("skipped_lines"))
    return best, skipped


def match_model_load(lines: DataFrame) -> DataFrame:
    """Best segment per topic ``(topic_id, segment_id, score)`` from match model lines."""
    return match_model_parse(lines)[0]


def _ranked_list(rows: DataFrame, key: str, other: str, rank: str, list_name: str) -> DataFrame:
    entry = F.struct(F.col(rank).alias("r"), F.format_string('{"%s":%s}', F.col(other).cast("string"),
                                                               fixed_decimals(F.col("score"), 10)).alias("s"))
    return rows.groupBy(key).agg(F.array_sort(F.collect_list(entry)).alias("_e")).select(
        F.col(key).cast("long").alias("id"),
        F.format_string('{"id":%s,"%s":[%s]}', F.col(key).cast("string"), F.lit(list_name),
                        F.array_join(F.transform("_e", lambda e: e["s"]), ",")).alias("line"),
    )


def match_model_lines(scores: DataFrame) -> DataFrame:
    """Match model lines ``(kind, id, line)`` from ranked scores.

    Per topic its segments in ``topic_rank`` order, then per segment its topics in ``segment_rank``
    order; ids are quoted, scores have 10 decimals rounded half to even.
    """
    topics = _ranked_list(scores, "topic_id", "segment_id", "topic_rank", "segmentMap").withColumn("kind", F.lit("topic"))
    segments = _ranked_list(scores, "segment_id", "topic_id", "segment_rank", "topicMap").withColumn("kind", F.lit("segment"))
    return topics.unionByName(segments).select("kind", "id", "line")


def write_lines_in_order(lines: DataFrame, path: str, order: list) -> None:
    """Write ``line`` values as one text file in the given order."""
    lines.repartition(1).sortWithinPartitions(*order).select("line").write.option("lineSep", "\r\n").text(path)


def topic_description_lines(top_terms: DataFrame, topics: DataFrame) -> DataFrame:
    """``(topic_id, line)`` with ``{id:T,topN:[{w:p},...]}``, terms by rank, p with 10 decimals (not JSON).

    Every ``topic_id`` of ``topics`` gets a line; without terms its list is empty.
    """
    entry = F.struct(F.col("rank").alias("r"), F.format_string("{%s:%s}", F.col("term"),
                                                               fixed_decimals(F.col("prob"), 10)).alias("s"))
    listed = top_terms.groupBy("topic_id").agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    return topics.select("topic_id").distinct().join(listed, "topic_id", "left").select(
        "topic_id",
        F.format_string("{id:%s,topN:[%s]}", F.col("topic_id").cast("string"),
                        F.coalesce(F.array_join(F.transform("_e", lambda e: e["s"]), ","), F.lit(""))).alias("line"),
    )
