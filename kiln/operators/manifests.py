"""Class lists and train/test manifests: parse, index, group and split.

A class file lists one class folder per line; a class's index is its 0-based
line position.  A manifest lists ``<class folder>/<image id>`` per line; the
entry names the file ``<image id>.jpg`` in that folder.  The split is by
exclusion: a file is a test file unless the train manifest lists it, and a
train file unless the test manifest lists it, so unlisted files land in both
splits and doubly listed files in neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.text import count_char, strip

TRAIN, TEST = "train", "test"
SPLITS = (TRAIN, TEST)


def class_dictionary(lines: DataFrame) -> DataFrame:
    """Stripped class name -> index; a repeated name keeps its last line position."""
    return (lines.select(strip("line").alias("class_name"), F.col("line_no").cast("int").alias("line_no"))
            .groupBy("class_name").agg(F.max("line_no").alias("class_ix")))


def inverse_dictionary(lines: DataFrame) -> DataFrame:
    """Line position -> stripped name, the map from a predicted index back to a class."""
    return lines.select(F.col("line_no").cast("int").alias("class_ix"), strip("line").alias("class_name"))


def sorted_classes(classes: DataFrame) -> DataFrame:
    """The dictionary ordered by name (code-point order), with a 1-based rank."""
    w = Window.orderBy(F.col("class_name").cast("binary"))
    return classes.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "class_name", "class_ix")


def tag_manifest_lines(lines: DataFrame) -> DataFrame:
    """Parse each line: well formed when the stripped text has exactly one '/'.

    Adds ``class_name``, ``file_name`` (id + '.jpg') and ``reason`` (null when well formed).
    """
    s = strip("line")
    slashes = count_char(s, "/")
    parts = F.split(s, "/", 2)
    reason = (F.when(F.length(s) == 0, F.lit("blank"))
              .when(slashes == 0, F.lit("no folder separator"))
              .when(slashes > 1, F.lit("several folder separators")))
    ok = reason.isNull()
    return (lines.withColumn("reason", reason)
            .withColumn("class_name", F.when(ok, F.element_at(parts, 1)))
            .withColumn("file_name", F.when(ok, F.concat(F.element_at(parts, 2), F.lit(".jpg")))))


def parse_manifest(lines: DataFrame) -> DataFrame:
    """Well-formed entries: listed_in, line_no, class_name, file_name (repeats kept)."""
    return (tag_manifest_lines(lines).where(F.col("reason").isNull())
            .select("listed_in", "line_no", "class_name", "file_name"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: lines that do not parse, with the raw text and a reason."""
    return (tag_manifest_lines(lines).where(F.col("reason").isNotNull())
            .select("listed_in", "line_no", "line", "reason"))


def split_exceptions(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files and manifest lines that a split by exclusion treats unusually: source, item_id, category, text.

    Files (file_id, path, class_name, file_name) are ``rejected`` if no folder can hold their
    name, ``leaked`` into both splits if no manifest lists them, and ``dropped`` from both if
    two do.  Lines are ``malformed`` if they do not parse.  ``text`` is the path or the raw line.
    """
    listed = parse_manifest(lines).groupBy("class_name", "file_name").agg(F.count_distinct("listed_in").alias("lists"))
    unusable = F.lit(False)
    for name in ("class_name", "file_name"):
        unusable = unusable | F.coalesce(F.col(name), F.lit("")).isin("", ".", "..")
    category = F.when(unusable, "rejected").when(F.col("lists").isNull(), "leaked").when(F.col("lists") > 1, "dropped")
    found = files.join(listed, ["class_name", "file_name"], "left").select(
        F.lit("file").alias("source"), F.col("file_id").alias("item_id"), category.alias("category"), F.col("path").alias("text"))
    bad = malformed_lines(lines).select("listed_in", "line_no", F.lit("malformed").alias("category"), "line")
    return found.where("category is not null").union(bad)


def group_manifest(entries: DataFrame) -> DataFrame:
    """File names per manifest and class in line order, repeats kept.

    The list is built by the aggregation itself (``collect_list`` of
    (line_no, name) structs, then sorted), one group per class folder.  A
    class's list is that class's own manifest lines, so its size is bounded by
    the manifest, not by the image collection.
    """
    return (entries.groupBy("listed_in", "class_name")
            .agg(F.array_sort(F.collect_list(F.struct("line_no", "file_name"))).alias("items"))
            .select("listed_in", "class_name",
                    F.transform("items", lambda it: it["file_name"]).alias("file_names"),
                    F.size("items").cast("bigint").alias("n_lines")))


def split_by_manifest(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Each file into 'test' unless train-listed and into 'train' unless test-listed.

    ``files`` needs class_name and file_name; ``entries`` the parsed manifests.
    Adds ``split`` and ``unlisted`` (listed in neither manifest).  Both
    lookups are one left join of the files with the distinct entries pivoted
    to two flags, so the file side is shuffled once.
    """
    listed = (entries.groupBy("class_name", "file_name")
              .agg(F.max(F.col("listed_in") == TRAIN).alias("in_train"),
                   F.max(F.col("listed_in") == TEST).alias("in_test")))
    flagged = (files.join(listed, ["class_name", "file_name"], "left")
               .withColumn("in_train", F.coalesce("in_train", F.lit(False)))
               .withColumn("in_test", F.coalesce("in_test", F.lit(False))))
    splits = F.filter(
        F.array(F.when(~F.col("in_test"), F.lit(TRAIN)), F.when(~F.col("in_train"), F.lit(TEST))),
        lambda s: s.isNotNull())
    return (flagged.withColumn("split", F.explode(splits))
            .withColumn("unlisted", ~F.col("in_train") & ~F.col("in_test"))
            .drop("in_train", "in_test"))


def leak_report(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Per class folder: files listed in one, both or neither manifest, and entries with no file."""
    distinct_entries = entries.select("listed_in", "class_name", "file_name").distinct()
    listed = (distinct_entries.groupBy("class_name", "file_name")
              .agg(F.max(F.col("listed_in") == TRAIN).alias("in_train"),
                   F.max(F.col("listed_in") == TEST).alias("in_test")))
    names = files.select("class_name", "file_name", F.lit(True).alias("has_file"))
    joined = names.join(listed, ["class_name", "file_name"], "full_outer")
    has_file = F.coalesce("has_file", F.lit(False))
    tr = F.coalesce("in_train", F.lit(False))
    te = F.coalesce("in_test", F.lit(False))

    def n(cond):
        return F.count_if(cond).cast("bigint")

    return joined.groupBy("class_name").agg(
        n(has_file).alias("n_files"),
        n(has_file & tr & ~te).alias("n_train_only"),
        n(has_file & te & ~tr).alias("n_test_only"),
        n(has_file & tr & te).alias("n_both"),
        n(has_file & ~tr & ~te).alias("n_neither"),
        n(~has_file & tr).alias("n_missing_train"),
        n(~has_file & te).alias("n_missing_test"),
    )


def attach_class_index(files: DataFrame, classes: DataFrame) -> DataFrame:
    """Left join each file's folder to the dictionary; ``class_ix`` null for unknown folders."""
    return files.join(classes, "class_name", "left")


def one_hot(index_col: str, num_classes: int):
    """A ``num_classes``-wide float array with 1.0 at ``index_col``; out-of-range indexes fail the job."""
    ix = F.col(index_col)
    checked = F.when((ix >= 0) & (ix < num_classes), ix).otherwise(
        F.raise_error(F.concat(F.lit("class index out of range: "), ix.cast("string"))))
    return F.transform(F.sequence(F.lit(0), F.lit(num_classes - 1)),
                       lambda i: F.when(i == checked, F.lit(1.0)).otherwise(F.lit(0.0)).cast("float"))
