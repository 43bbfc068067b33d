"""Key/value text files: ``key,value`` lines as upstream jobs drop them and as we hand them on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def split_kv_line(line: F.Column) -> F.Column:
    """Fields of a line after dropping one trailing carriage return, split at every comma, with
    trailing empty fields removed (so ``a,b,`` has two fields and ``a,`` one)."""
    body = F.regexp_replace(line, r"\r\z", "")
    stripped = F.regexp_replace(body, r",+\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, ",", -1))


def kv_text_ingest(lines: DataFrame, name_prefix: str = "0") -> DataFrame:
    """Key/value rows of data files, ``(file_name, line_no, key, value)``.

    Only files whose name starts with ``name_prefix`` are read (checksums, markers and reducer
    outputs are skipped); lines with other than exactly two fields are dropped.
    """
    data = lines.filter(F.col("file_name").startswith(name_prefix)).withColumn("_f", split_kv_line(F.col("line")))
    return data.filter(F.size("_f") == 2).select(
        "file_name", "line_no", F.col("_f")[0].alias("key"), F.col("_f")[1].alias("value"))


def kv_dropped_lines(lines: DataFrame, name_prefix: str = "0") -> DataFrame:
    """Lines dropped per data file: ``(file_name, lines, dropped)``."""
    data = lines.filter(F.col("file_name").startswith(name_prefix))
    return data.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.size(split_kv_line(F.col("line"))) != 2).alias("dropped"),
    )


def read_kv_text_lines(spark: SparkSession, folder: str, name_glob: str = "0*") -> DataFrame:
    """Lines of the matching files directly inside ``folder``: ``(file_name, line)``.

    The files are read in parallel; a line keeps its carriage return, which the ingest removes.
    """
    raw = (
        spark.read.option("pathGlobFilter", name_glob).option("recursiveFileLookup", "false")
        .option("lineSep", "\n").text(folder)
    )
    return raw.select(F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file_name"),
                      F.col("value").alias("line"))


def kv_lines(docs: DataFrame, key_col: str = "uid", value_col: str = "text") -> DataFrame:
    """``key,value`` text, unquoted and unescaped."""
    return docs.select(F.col(key_col).alias(key_col),
                       F.concat(F.col(key_col), F.lit(","), F.coalesce(F.col(value_col), F.lit(""))).alias("line"))


def kv_text_export(docs: DataFrame, path: str, key_col: str = "uid", value_col: str = "text") -> DataFrame:
    """Write ``key,value`` lines ending in CRLF under ``path`` (a new folder); returns the lines."""
    lines = kv_lines(docs, key_col, value_col)
    lines.select("line").write.option("lineSep", "\r\n").text(path)
    return lines


def read_sequencefile(spark: SparkSession, path: str, key_name: str = "key", value_name: str = "value",
                      value_type: str = "string") -> DataFrame:
    """A Hadoop SequenceFile of Text/Text or Text/IntWritable records as a DataFrame."""
    rdd = spark.sparkContext.sequenceFile(path)
    return spark.createDataFrame(rdd, f"`{key_name}` string, `{value_name}` {value_type}")


def write_sequencefile(df: DataFrame, path: str, key_col: str, value_col: str) -> None:
    """Write two columns as a Hadoop SequenceFile (Text keys; Text or IntWritable values)."""
    value_class = "IntWritable" if dict(df.dtypes)[value_col] == "int" else "Text"
    df.select(key_col, value_col).rdd.map(lambda r: (r[0], r[1])).saveAsNewAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat", "org.apache.hadoop.io.Text",
        f"org.apache.hadoop.io.{value_class}")
