"""Removing lines that repeat an earlier line, exactly or up to one word.

Two lines are one edit apart (a word replaced, added or left out) exactly when they agree
after one word is taken out, at the same place, of one or both.  So each line stands for its
deletion neighbourhood: the hashes of what is left when a word is taken out, and of the line
as it is, for each place.  All lines that share such a key are within one edit of each other,
and the earliest of them makes the others redundant: no pairs are formed.

A line has as many keys as words, so they are only made where they can matter.  First, one
edit leaves one half of a line untouched; lines whose halves are unique drop out.  Then
gaps of a few words are taken out, and only gaps with a match are searched word by word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import written
from tessera.sources.tables import load

MIN_WORDS = 5
MIN_CHARACTERS = 10
GAP_WORDS = 16

# Lines in scripts that are written without blanks between words.
_UNSPACED = r"^\S*[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]\S*$"

_HALVES = """transform(
    if(n_words % 2 = 1, array(n_words div 2, n_words div 2 + 1), array(n_words div 2)),
    p -> array(xxhash64('head', substring_index(line, ' ', p)), xxhash64('tail', substring_index(line, ' ', -p))))"""


def _without(start: str, width: str) -> str:
    """SQL for the hash of a line without the ``width`` words from ``start`` on."""
    return (f"xxhash64({start}, substring_index(line, ' ', {start}), "
            f"substring_index(line, ' ', -greatest(0, n_words - {start} - {width})))")


def _lines(documents: DataFrame) -> DataFrame:
    """key, doc_id, line_no, line, n_words and hash of every line that is not blank.

    n_words is null for lines too short to be compared up to one word.  In scripts without
    blanks each character counts as a word; ``line`` then has them apart, each with a mark
    that keeps them from equalling words of one character."""
    text = F.col("text").cast("string")
    blanks = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    apart = (blanks == 0) & (F.length("line") >= MIN_CHARACTERS) & F.col("line").rlike(_UNSPACED)
    return (documents.where("text is not null")
            .select("doc_id", F.xxhash64("doc_id", text).alias("key"),
                    F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
            .where(F.btrim("line", F.lit(" \t\r")) != "")
            .select("doc_id", "key", "line_no", F.xxhash64("line").alias("hash"), blanks.alias("blanks"),
                    F.when(apart, F.rtrim(F.regexp_replace("line", "(.)", "$1\u0001 "))).alias("apart"), "line")
            .select("doc_id", "key", "line_no", "hash", F.coalesce("apart", "line").alias("line"),
                    F.when(F.col("apart").isNotNull(), F.length("line"))
                    .when(F.col("blanks") + 1 >= MIN_WORDS, F.col("blanks") + 1).cast("int").alias("n_words")))


def _shared(keys: DataFrame) -> DataFrame:
    """The keys that more than one line has."""
    return (keys.groupBy("near").agg(F.min("hash").alias("low"), F.max("hash").alias("high"))
            .where("low <> high").select("near"))


def near_lines(lines: DataFrame) -> DataFrame:
    """Lines that have an earlier line within one edit: hash.

    ``lines`` has hash, line, n_words and first, a sortable position, one row per line.
    """
    gaps = lines.select("hash", F.explode(F.expr(
        f"""transform(sequence(0, n_words, {GAP_WORDS}), s -> named_struct('start', s, 'keys',
            array({_without('s', GAP_WORDS)}, {_without('s', GAP_WORDS - 1)})))""")).alias("gap"))
    gaps = written(gaps.select("hash", "gap.start", F.explode("gap.keys").alias("near")), "line-gaps")
    places = gaps.join(_shared(gaps), "near", "left_semi").select("hash", "start").distinct()
    one = F.expr(f"""flatten(transform(sequence(start, least(start + {GAP_WORDS}, n_words)), i ->
        if(i < n_words, array(named_struct('at', i, 'out', 1, 'near', {_without('i', 1)}),
                              named_struct('at', i, 'out', 0, 'near', {_without('i', 0)})),
                        array(named_struct('at', i, 'out', 0, 'near', {_without('i', 0)})))))""")
    variants = written(lines.join(places, "hash").select("hash", "first", F.explode(one).alias("v"))
                       .select("hash", "first", "v.*").distinct(), "line-variants")
    earliest = variants.groupBy("near").agg(F.min(F.struct("first", "hash", "out")).alias("e"))
    links = (variants.join(earliest, "near").where("hash <> e.hash")
             .select("hash", "at", "out", F.col("e.hash").alias("other"), F.col("e.out").alias("other_out")))
    # Equal hashes are only a hint; the words that are left decide.
    rest = lambda out: F.expr(f"""concat(substring_index(line, ' ', at), '\\n',
        substring_index(line, ' ', -greatest(0, n_words - at - {out})))""")
    text = lines.select("hash", "line", "n_words")
    links = (links.join(text, "hash").select("hash", "at", "other", "other_out", rest("out").alias("rest"))
             .join(text.withColumnRenamed("hash", "other"), "other")
             .where(rest("other_out") == F.col("rest")))
    return links.select("hash").distinct()


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """Documents without the lines that repeat an earlier line or differ from one by a word.

    Earlier means in a document with a smaller doc_id, or further up in the same one.  Lines
    of fewer than five words are only removed if they repeat an earlier one exactly; blank
    lines and the lines that stand first are kept.  An earlier line counts even if it is
    itself removed.  Words are separated by single blanks, and case counts.  In scripts
    without blanks, lines of ten characters or more may differ by one character.

    Returns all columns, with the lines removed from text, and adds n_lines (before) and
    n_removed; existing columns of these names are replaced.  A null text stays null with no
    lines.  Rows that agree in doc_id and text count as one document and keep the same lines;
    a null doc_id comes first.
    """
    documents = documents.drop("n_lines", "n_removed")
    position = F.struct("doc_id", "key", "line_no")
    seen = written(_lines(documents).select("key", "doc_id", "line_no", "hash",
                                           F.when(F.col("n_words").isNotNull(), F.expr(_HALVES)).alias("halves")),
                   "lines")
    halves = seen.select("hash", F.explode(F.flatten("halves")).alias("near"))
    firsts = seen.groupBy("hash").agg(F.min(position).alias("first"), F.count(F.lit(1)).alias("times"))
    firsts = written(firsts, "first-lines")
    close = halves.join(_shared(halves), "near", "left_semi").select("hash").distinct()
    close = firsts.join(close, "hash", "left_semi").select("hash", "first")
    close = written(_lines(documents).select("hash", "key", "line_no", "line", "n_words")
                    .join(close, "hash").where("key = first.key and line_no = first.line_no")
                    .select("hash", "line", "n_words", "first").dropDuplicates(["hash"]), "close-lines")
    near = near_lines(close).withColumn("near", F.lit(True))
    redundant = written(firsts.join(near, "hash", "left").where("times > 1 or near"), "redundant-lines")
    gone = (seen.select("key", "doc_id", "line_no", "hash").join(redundant, "hash")
            .where((F.col("near").isNotNull()) | (position != F.col("first")))
            .groupBy("key").agg(F.collect_set("line_no").alias("gone")))
    # The documents' own columns stay nested until the end, so any names may occur there.
    rows = documents.select(F.xxhash64("doc_id", F.col("text").cast("string")).alias("key"),
                            F.struct("*").alias("document"))
    own = F.split(F.col("document.text").cast("string"), "\n")
    # The text is split once, as the lambda's argument, and its lines are taken by number.
    kept = F.when(F.col("gone").isNull(), F.col("document.text").cast("string")).otherwise(F.expr(r"""transform(
        array(split(string(document.text), '\n')), parts -> array_join(
            transform(array_except(sequence(0, size(parts) - 1), gone), i -> parts[i]), '\n'))[0]"""))
    return (rows.join(gone, "key", "left")
            .select(*((kept if c == "text" else F.col("document").getField(c)).alias(c) for c in documents.columns),
                    F.when(own.isNull(), 0).otherwise(F.size(own)).cast("long").alias("n_lines"),
                    F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"))
            .withColumn("n_removed", F.greatest("n_removed", F.lit(0).cast("long"))))


def repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its repeated lines, and how many those were."""
    return (without_repeated_lines(load(spark, data_dir, "documents").select("doc_id", "text"))
            .select("doc_id", "n_lines", "n_removed", "text"))
