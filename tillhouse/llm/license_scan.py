"""Licence notices in documents, by ordered signature rules and DataFrame functions only.

A text is reduced to its lower-case words. Rules whose keyword occurs are tried;
of their matches, those inside another one are dropped, and of two over the same
words the earlier rule counts. All of it happens within a document's row, so
nothing is shuffled. Null texts have no words.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.license_rules import PLAIN_PHRASES, Rule, signature_rules

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASE = f" (?=(?:{'|'.join(PLAIN_PHRASES)}) )"
#: One of these stands in every text that any rule can match.
ROOTS = ("licen", "cc by", "cc0", "gpl", "gfdl", "creative commons", "public domain", "hereby granted", "permission to use", "redistribution", "names of its", "free software", "provided as is", "unencumbered", "proprietary", "rights reserved", "droits r", "rechte vor", "derechos res")
DETECTION = "struct<start:int,end:int,rule:int,label:string,certainty:double>"


def spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def matches(words: Column, rule: Column) -> Column:
    """Places of a rule's matches: what lies between them tells where each begins."""
    pattern = F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )"))
    found = F.regexp_extract_all(words, pattern, F.lit(0))
    between = F.slice(F.split(words, pattern, -1), 1, F.size(found))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{DETECTION}>").alias("places"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["between"])
        end = begin + F.length(part["found"])
        place = F.struct(begin.alias("start"), end.alias("end"), rule["rule"].alias("rule"), rule["label"].alias("label"), rule["certainty"].alias("certainty"))
        return F.struct(end.alias("at"), F.array_append(state["places"], place.cast(DETECTION)).alias("places"))

    return F.aggregate(F.arrays_zip(between.alias("between"), found.alias("found")), start, step)["places"]


def outermost(detections: Column) -> Column:
    """Without matches inside another one; they come by start, then longest, then earliest rule."""
    ordered = F.array_sort(detections, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).when(a["end"] != b["end"], b["end"] - a["end"]).otherwise(a["rule"] - b["rule"]))
    start = F.struct(F.lit(0).alias("reach"), F.array().cast(f"array<{DETECTION}>").alias("kept"))

    def step(state: Column, found: Column) -> Column:
        new = found["end"] > state["reach"]
        return F.struct(F.greatest(state["reach"], found["end"]).alias("reach"), F.when(new, F.array_append(state["kept"], found)).otherwise(state["kept"]).alias("kept"))

    return F.aggregate(ordered, start, step)["kept"]


def scan(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """doc_id, words (joined by spaces) and detections (start and end in them, rule, label, certainty)."""
    table = json.dumps([asdict(rule) | {"rule": i} for i, rule in enumerate(rules or signature_rules())])
    known = F.from_json(F.lit(table), "array<struct<label:string,pattern:string,keyword:string,certainty:double,rule:int>>")
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), SEPARATORS, " "), F.lit(" "))
    read = docs.select("doc_id", F.regexp_replace(words, "^ +| +$", " ").alias("words"))
    likely = F.lit(False)
    for root in ROOTS:
        likely |= F.contains("words", F.lit(root))
    tried = F.filter(known, lambda rule: F.contains(F.col("words"), rule["keyword"]))
    found = outermost(F.flatten(F.transform(tried, lambda rule: matches(F.col("words"), rule))))
    return read.withColumn("detections", F.when(likely, found).otherwise(F.array().cast(f"array<{DETECTION}>")))


def run_license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and detected licences of all documents."""
    found = scan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    n_words = F.greatest(spaces(F.col("words")) - 1, F.lit(0).cast("long"))
    known = F.array_compact(F.array(*(F.when(F.contains("words", F.lit(f" {phrase} ")), label) for phrase, label in PLAIN_PHRASES.items())))
    parts = F.when(F.size(known) > 0, F.split("words", PHRASE, -1))
    counted = found.select("doc_id", "detections", n_words.alias("n_words"), known.alias("known"), parts.alias("parts"))
    labels = F.array_sort(F.array_union("known", F.transform("detections", lambda d: d["label"])))
    return counted.select(
        "doc_id",
        "n_words",
        F.coalesce(F.size("parts") - 1, F.lit(0)).cast("long").alias("n_base"),
        spaces(F.element_at("parts", 1)).alias("first_word"),
        (F.col("n_words") - spaces(F.element_at("parts", -1))).alias("last_word"),
        F.array_join(F.array_sort("known"), ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.greatest(F.coalesce(F.array_max(F.transform("detections", lambda d: d["certainty"])), F.lit(0.0)), F.when(F.size("known") > 0, 0.5).otherwise(0.0)).alias("score"),
    )
