"""Fill-in-the-middle: documents cut into prefix, middle and suffix, for training a model to write the middle.

A text is cut between lines. Two numbers drawn from the digest of ``seed`` and
doc_id say how many lines the prefix has, and how many prefix and middle have
together. A pattern made for each row repeats the pattern of a line so often,
without giving anything back, and so captures the three parts in one match. Its
work grows with the length of the text, however many lines that has.

Markers tell the parts apart, in one of two orders: ``psm`` is prefix, suffix,
middle; ``spm`` is suffix, prefix, middle. A document stays ``plain`` if it is
empty, if it already holds a marker, or if it was not drawn.

Null texts count as empty. A null doc_id draws like an empty one. Repeated rows
give repeated results. Columns besides doc_id and text are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LINE = r"[^\n]*\n|[^\n]+"

#: What ``run_fill_in_middle`` returns, in DuckDB's SQL with lists of lines.
LINES_CUT_BY_DIGEST = r"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\n]*\n|[^\n]+') AS lines, sha256('7:' || doc_id) AS digest
    FROM documents
), drawn AS (
    SELECT *, len(lines) AS n, [CAST('0x' || digest[8 * i + 1 : 8 * i + 8] AS BIGINT) FOR i IN range(4)] AS h
    FROM docs
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
        CASE WHEN text = '' OR contains(text, '<P>') OR contains(text, '<S>') OR contains(text, '<M>') THEN 'plain'
            WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), parts AS (
    SELECT *, array_to_string(lines[1 : a], '') AS prefix, array_to_string(lines[a + 1 : b], '') AS middle,
        array_to_string(lines[b + 1 : n], '') AS suffix
    FROM cut
)
SELECT doc_id, n, form,
    CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form WHEN 'plain' THEN text
        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
    sha256(text) AS restored_sha256
FROM parts
"""


def draw(place: int) -> Column:
    """One of the digest's groups of eight hexadecimal digits, as a number."""
    return F.conv(F.substring("digest", 8 * place + 1, 8), 16, 10).cast("long")


def transform(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """doc_id, n (lines), form and output of every document; ``percent`` of them are drawn for cutting."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.sha2(key, 256).alias("digest"))
    docs = docs.withColumn("n", F.regexp_count("text", F.lit(LINE)).cast("long"))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (
        F.when((F.col("text") == "") | marked | (draw(2) % 100 >= percent), "plain")
        .when(draw(3) % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    docs = docs.select("*", form.alias("form"), (draw(0) % (F.col("n") + 1)).alias("one"), (draw(1) % (F.col("n") + 1)).alias("other"))
    # Java tries a possessive group in a loop; a greedy or lazy one would need a stack as deep as the text has lines.
    pattern = F.format_string(
        rf"\A((?:{LINE}){{%d}}+)((?:{LINE}){{%d}}+)((?s:.*))\z", F.least("one", "other"), F.abs(F.col("one") - F.col("other"))
    )
    parts = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, parts))
    return docs.select("doc_id", "n", "form", output.alias("output"))


def restore(transformed: DataFrame) -> DataFrame:
    """Adds prefix, middle and suffix (null if plain) and ``restored``, the text that was cut, from output and form alone."""
    parts = F.split(F.substring("output", F.lit(len(PREFIX) + 1), F.length("output")), f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    found = transformed.withColumn("parts", F.when(F.col("form") != "plain", parts))
    swapped = F.col("form") == "spm"
    found = found.select(
        *transformed.columns,
        F.when(swapped, F.col("parts")[1]).otherwise(F.col("parts")[0]).alias("prefix"),
        F.col("parts")[2].alias("middle"),
        F.when(swapped, F.col("parts")[0]).otherwise(F.col("parts")[1]).alias("suffix"),
    )
    return found.withColumn("restored", F.coalesce(F.concat("prefix", "middle", "suffix"), "output"))


def run_fill_in_middle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents cut for filling in the middle: lengths, and digests of the outputs and of the texts restored from them."""
    restored = restore(transform(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    return restored.select(
        "doc_id",
        "n",
        "form",
        F.length("prefix").cast("long").alias("prefix_chars"),
        F.length("middle").cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )
