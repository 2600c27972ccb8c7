"""Personal data and secrets in texts: fixed patterns, and a classifier trained by weak supervision.

E-mail addresses, IP addresses, payment cards and phone numbers follow fixed
rules. Other tokens that hold digits may be passwords, keys or account numbers.
No labels exist for them, so several labelers vote: by shape, by a gazetteer of
key names, by context and by how letters and digits alternate. Expectation
maximisation over the vote patterns of the whole corpus estimates how reliable
each labeler is; its verdicts then train a logistic classifier, which decides.

Only counts of vote patterns reach the driver; their number is fixed by the
number of labelers. Offsets are code points, ends exclusive. Null texts are empty.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone", "secret")
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number is tried from its first digit only: what fails there fails from every later digit too.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
TOKEN = re.compile(r"(?<!\S)[^\s0-9]*[0-9]\S*")

#: Names that announce a secret or an account, and names of ordinary numbers.
SECRET_NAMES = frozenset("password passwd passwort contraseña pwd pass secret token key apikey api_key auth credential credentials pin ssn iban passport account konto login".split())
ORDINARY_NAMES = frozenset("version page chapter section year isbn issue volume figure table line license step item model build part".split())
NAME_BEFORE = re.compile(r"([^\W\d]+)[\s\"']*[=:]?[\s\"']*$")
ORDINARY_SHAPE = re.compile(r"[#$€£(]*[0-9]+([.,:/%-][0-9]*)*[a-z]{0,2}[%)]*")
N_LABELERS = 4


def emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in MAIL_NAME:
            start -= 1
        host = MAIL_HOST.match(text, at) if start < at else None
        if host:
            free = host.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def passes_luhn(digits: str) -> bool:
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four kinds with fixed rules, by start and then by kind."""
    spans = [("email", a, b) for a, b in emails(text)]
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                spans.append(("ip", *m.span()))
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and passes_luhn(digits):
                    spans.append(("card", *m.span()))
        for m in PHONE.finditer(text) if "+" in text else ():
            if 10 <= len(DIGIT.findall(m[0])) <= 15:
                spans.append(("phone", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def votes(text: str, start: int, end: int) -> tuple[int, ...]:
    """What each labeler says of a token: 1 private, 0 ordinary, -1 nothing."""
    token = text[start:end]
    letters = sum(c.isalpha() for c in token)
    digits = sum("0" <= c <= "9" for c in token)
    shape = 0 if ORDINARY_SHAPE.fullmatch(token) and len(token) < 9 else 1 if len(token) >= 12 and digits >= 3 and letters + digits >= 0.8 * len(token) else -1
    named = NAME_BEFORE.search(text, max(0, start - 40), start)
    word = named[1].lower().rpartition("_")[2] if named else ""
    name = 1 if word in SECRET_NAMES else 0 if word in ORDINARY_NAMES else -1
    before = text[max(0, start - 2) : start].strip(" \"'")[-1:]
    context = 1 if before in ("=", ":") and before else 0 if before in tuple("#$€£.") and before else -1
    turns = sum((a in "0123456789") != (b in "0123456789") for a, b in zip(token, token[1:]))
    mixture = 1 if turns >= 4 and letters >= 3 else 0 if turns <= 1 else -1
    return shape, name, context, mixture


def candidates(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, tuple[int, ...]]]:
    """Tokens with digits outside the fixed spans, without a leading ``name=`` or closing punctuation, and their votes."""
    if not DIGIT.search(text):
        return
    ends = iter([*taken, ("", len(text), len(text))])
    _, low, high = next(ends)
    for m in TOKEN.finditer(text):
        start, end = m.span()
        cut = max(text.rfind("=", start, end - 1), text.rfind(":", start, m.end() - 1))
        start = cut + 1 if cut > start else start
        while end > start and text[end - 1] in ".,;:!?)]}\"'":
            end -= 1
        while start < end and text[start] in "([{\"'":
            start += 1
        while high <= start and low < len(text):
            _, low, high = next(ends)
        if end - start >= 4 and end <= low:
            yield start, end, votes(text, start, end)


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that a token with each vote pattern is private, by expectation maximisation."""
    says = np.stack([patterns == -1, patterns == 0, patterns == 1], 2).astype(float)
    private = np.clip(0.5 + 0.4 * (2 * (patterns == 1).sum(1) - (patterns >= 0).sum(1)) / patterns.shape[1], 0.05, 0.95)
    for _ in range(rounds):
        log = []
        for weight in (counts * (1 - private), counts * private):
            # One added vote of each kind keeps rare votes from deciding alone.
            rates = (np.einsum("p,plv->lv", weight, says) + 1) / (weight.sum() + 3)
            log.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + np.einsum("plv,lv->p", says, np.log(rates)))
        private = 1 / (1 + np.exp(np.clip(log[0] - log[1], -30, 30)))
    return private


def indicators(patterns: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(patterns)), patterns == 1, patterns == 0]).astype(float)


def train(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic weights for the votes, fitted by Newton steps to the estimated probabilities."""
    x, y = indicators(patterns), estimate(patterns, counts)
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (y - p)) - weights
        weights += np.linalg.solve((x.T * (counts * p * (1 - p))) @ x + np.eye(len(weights)), slope)
    return weights


def fit(docs: DataFrame) -> frozenset[tuple[int, ...]]:
    """The vote patterns that the trained classifier calls private."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[int, ...]] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                text = text.as_py() or ""
                if DIGIT.search(text):
                    seen.update(v for _, _, v in candidates(text, fixed_spans(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.list_(pa.int32())), pa.array(list(seen.values()), pa.int64())], ["votes", "n"])

    rows = docs.select("text").mapInArrow(count, "votes array<int>, n bigint").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    if not rows:
        return frozenset()
    weights = train(np.array([r.votes for r in rows]), np.array([r.n for r in rows], float))
    every = np.array(list(product((-1, 0, 1), repeat=N_LABELERS)))
    # Silence and contradiction are no evidence: at least one labeler must say private.
    private = (indicators(every) @ weights > 0) & (every == 1).any(1)
    return frozenset(map(tuple, every[private].tolist()))


def spans(text: str, private: frozenset[tuple[int, ...]]) -> list[tuple[str, int, int]]:
    fixed = fixed_spans(text)
    more = [("secret", a, b) for a, b, v in candidates(text, fixed) if v in private]
    return sorted(fixed + more, key=lambda s: (s[1], KINDS.index(s[0])))


def find(docs: DataFrame, private: frozenset[tuple[int, ...]], column: str = "personal_data") -> DataFrame:
    """The documents with ``column``, an array of kind, start and end; a column of that name is replaced."""
    docs = docs.drop(column)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in spans(text.as_py() or "", private)] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, SPAN_TYPE)], [*batch.schema.names, column])

    return docs.mapInArrow(search, T.StructType([*docs.schema.fields, T.StructField(column, T._parse_datatype_string(SPANS))]))


def mask(docs: DataFrame, private: frozenset[tuple[int, ...]]) -> DataFrame:
    """The documents with every span replaced by its kind in angle brackets; overlapping spans become one."""

    def masked(text: str | None) -> str | None:
        parts, done = [], 0
        for kind, start, end in spans(text, private) if text else ():
            if start >= done:
                parts += [text[done:start], f"<{kind}>"]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array([masked(text.as_py()) for text in batch.column(at)], batch.schema.field(at).type))

    return docs.mapInArrow(replace, docs.schema)


def run_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all documents: counts of the fixed kinds and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")

    def listed(array):
        return F.array_join(F.transform(array, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str):
        return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("personal_data", lambda s: s["kind"] != "secret")
    return find(docs, fit(docs)).select("doc_id", *map(number, KINDS[:4]), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))
