"""File-based sources: text lines, class-per-folder listings and image files.

These read folders of files (rather than tables) with Spark's own sources:
``text`` for lines, ``binaryFile`` for listings and bytes, and ``image`` for
decoding in the JVM.  Listing never selects ``content``, so Spark does not
read file bytes for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.text import class_from_path, file_from_path, strip
from kiln.session import reliable_checkpoint


def line_scan(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path``, stripped of white space at both ends; blank lines stay."""
    return spark.read.text(path).select(strip("value").alias("line"))


def numbered_lines(spark: SparkSession, path: str, by_folder: bool = False) -> DataFrame:
    """Every line of the text files at ``path`` with its 0-based position in its file.

    Columns: file, position, text (stripped as in ``line_scan``), and the partition columns
    that the folder names hold.  A line ends at LF, CR LF or a lone CR, and nothing
    follows the last line end.  Large files are read by many tasks: lines are counted
    for each part of a file, and the counts of earlier parts are added.  With
    ``by_folder`` the files of a folder count as one text, in order of their names,
    which is how a sorted table is written; ``file`` is then the folder.
    """
    lines = spark.read.text(path)
    kept = [c for c in lines.columns if c != "value"]
    file = F.col("_metadata.file_path")
    group = F.regexp_replace(file, "/[^/]*$", "") if by_folder else file
    # Row numbers only hold for one reading, so the lines are stored before their parts are counted.
    lines = reliable_checkpoint(lines.select(
        *kept, group.alias("file"), strip("value").alias("text"), F.monotonically_increasing_id().alias("row"),
        F.struct(F.length(file).alias("digits"), file.alias("name"), F.col("_metadata.file_block_start").alias("start")).alias("part")))
    parts = lines.groupBy("file", "part").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    before = F.sum("n").over(Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("file", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(parts, ["file", "part"]).select(*kept, "file", (F.col("row") + F.col("shift")).alias("position"), "text")


def list_class_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Every file under ``root`` with its class folder (the parent folder) and file name, without bytes."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).load(root))
    return files.select("path", "length", "modificationTime",
                        class_from_path("path").alias("class_name"), file_from_path("path").alias("file_name"))


def image_scan(spark: SparkSession, path: str) -> DataFrame:
    """Image files decoded in the JVM by Spark's ``image`` source, as RGB(A) pixel rows.

    Spark stores pixels in OpenCV order (B, G, R[, A]); the channels are
    reordered to R, G, B[, A] here so the rows match the rest of the
    library's image tables.  Files that do not decode are dropped by the
    source (``dropInvalid``).
    """
    raw = (spark.read.format("image").option("dropInvalid", True).option("recursiveFileLookup", "true")
           .load(path).select("image.*"))
    return _bgr_to_rgb(raw.select(F.col("origin").alias("path"), "height", "width",
                                  F.col("nChannels").alias("channels"), F.col("data").alias("pixels")))


def _bgr_to_rgb(df: DataFrame) -> DataFrame:
    """Swap the first and third channel of every pixel (a per-batch NumPy pass)."""
    import numpy as np

    def run(batches):
        for pdf in batches:
            out = []
            for buf, c in zip(pdf["pixels"], pdf["channels"]):
                a = np.frombuffer(buf, dtype=np.uint8).reshape(-1, int(c)).copy()
                if int(c) >= 3:
                    a[:, [0, 2]] = a[:, [2, 0]]
                out.append(a.tobytes())
            pdf = pdf.copy()
            pdf["pixels"] = out
            yield pdf

    return df.mapInPandas(run, df.schema)
