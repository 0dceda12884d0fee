"""Finding and masking credentials in texts.

One pass of an Aho-Corasick automaton finds the words that credentials come with. Anchored patterns run only
where it hits. Tokens that carry a checksum must pass it. Long hexadecimal runs have no such word and are
searched for directly.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds of findings in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "forge", "registry", "chat", "cloud", "private_key")
#: Words after which a value may be assigned, in small letters.
ASSIGNED = ("password", "passwd", "secret", "token", "api_key", "apikey")
#: Prefixes of tokens whose last six characters are a base-62 CRC-32 of the 30 before.
CHECKED = {"ghp_": "forge", "gho_": "forge", "ghu_": "forge", "ghs_": "forge", "ghr_": "forge", "npm_": "registry"}
#: Prefixes of tokens without a checksum, with their kinds and the rest of their form.
SHAPED = {"github_pat_": ("forge", "[0-9A-Za-z]{22}_[0-9A-Za-z]{59}"), "AIza": ("cloud", "[0-9A-Za-z_-]{35}")} | {
    f"xox{c}-": ("chat", "[0-9A-Za-z]+-[0-9A-Za-z-]{10,}") for c in "abeoprs"}
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

_ASSIGN = r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Between a key's lines: white space, line breaks written as in JSON or source code, and the marks that join strings there.
_GAP = r"""(?:\s|\\+[nrt]|["',+>#*])*+"""
_HEADERS = rf"(?:{_GAP}[A-Za-z][A-Za-z0-9-]*:\s*[^\s\\]+)*+"
_KEY_LINES = rf"(?:{_GAP}(?:[A-Za-z0-9+/=]|\\+/){{16,}}+)++"
_LAST_LINE = r"""(?:(?:\r?\n|(?:\\+r)?\\+n)[A-Za-z0-9+/=]++(?=["'\\\r\n]|\Z))?"""
#: A key up to its END line or, if there is none, as far as lines of key characters follow.
_KEY_BLOCK = (rf"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{_HEADERS}[A-Za-z0-9+/=\s\\\"',>#*]*+-----END [A-Z ]*PRIVATE KEY-----"
              rf"|{_HEADERS}{_KEY_LINES}{_LAST_LINE})?")

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))


def checksum_holds(body: str, check: str) -> bool:
    """Whether six base-62 digits are the CRC-32 of a token's body."""
    value = 0
    for c in check:
        value = value * 62 + DIGITS.index(c)
    return value == zlib.crc32(body.encode())


class SecretFinder:
    """Finds credentials in one text after another."""

    def __init__(self) -> None:
        self.assign, self.access = re.compile(_ASSIGN), re.compile("AKIA[A-Z0-9]+")
        self.hex, self.checked = re.compile("[0-9a-f]{24,}"), re.compile("[0-9A-Za-z]{36}(?![0-9A-Za-z])")
        self.key_block = re.compile(_KEY_BLOCK)
        self.shaped = {p.lower(): (kind, re.compile(f"{re.escape(p)}{form}(?![0-9A-Za-z])")) for p, (kind, form) in SHAPED.items()}
        self.words = ahocorasick.Automaton()
        for word in ASSIGNED:
            self.words.add_word(word, ("assign", len(word)))
        for word in ("akia", "-----begin ", *CHECKED, *self.shaped):
            self.words.add_word(word, (word, len(word)))
        self.words.make_automaton()

    def __call__(self, text: str) -> list[tuple[str, int, int]]:
        """All findings as (kind, start, end) in characters, by start, then kind.

        Findings of one kind don't overlap: a match takes up its characters even if it is too short to count.
        """
        found = [("hex", *m.span()) for m in self.hex.finditer(text)]
        past = dict.fromkeys(KINDS, 0)
        # Only ASCII letters change case, so places stay the same.
        for last, (word, size) in self.words.iter(text.encode().lower().decode()):
            at = last + 1 - size
            shape = self.shaped.get(word)
            kind = shape[0] if shape else {"akia": "access", "-----begin ": "private_key"}.get(word) or CHECKED.get(word, word)
            if at < past[kind]:
                continue
            if kind == "assign":
                match = self.assign.match(text, at)
                good = match and len(match[1]) >= 6
            elif kind == "access":
                match = self.access.match(text, at)
                good = match and len(match[0]) >= 20
            elif shape:
                match = good = shape[1].match(text, at)
            elif kind == "private_key":
                match = good = self.key_block.match(text, at)
            else:
                match = self.checked.match(text, last + 1) if text.startswith(word, at) else None
                good = match and checksum_holds(match[0][:30], match[0][30:])
            if match:
                past[kind] = match.end()
            if good:
                found.append((kind, at, match.end()))
        return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def find_secrets(docs: DataFrame, text: str = "text", name: str = "secrets") -> DataFrame:
    """Add (or replace) column ``name``: the credentials in each whole text, as kind, start and end.

    Places count characters; ``end`` is exclusive. Null and empty texts have none. Adds no shuffle.
    """
    docs = docs.drop(name)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SecretFinder()
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            found = [[dict(zip(("kind", "start", "end"), x)) for x in finder(t.as_py() or "")] for t in texts]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=[*batch.schema.names, name])

    return docs.mapInArrow(find, T.StructType([*docs.schema.fields, T.StructField(name, SPANS)]))


def _looks_secret(kind: Column, found: Column) -> Column:
    """Whether a finding is more than code or prose that names a secret, or the digest of a commit or file."""
    value = F.regexp_extract(found, r"[:=]\s*[\"']?(.*)$", 1)
    return (F.when(kind == "assign", value.rlike(r"[0-9]|^[^.]{20,}$"))
            .when(kind == "hex", ~F.char_length(found).isin(40, 64)).otherwise(True))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "<secret>") -> DataFrame:
    """Replace the credentials in each text by ``mask``, overlapping ones together. Null texts stay null.

    Of values assigned to words such as ``token``, only those with a digit, or 20 characters without a dot, are masked:
    others are mostly code and prose. Hexadecimal runs of 40 or 64 characters are digests unless they are assigned.
    """
    found = f"{text}_secrets"
    while found in docs.columns:
        found += "_"
    docs = find_secrets(docs, text, found)
    body = F.col(text)
    docs = docs.withColumn(found, F.filter(found, lambda x: _looks_secret(x["kind"], F.substring(body, x["start"] + 1, x["end"] - x["start"]))))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done, x):
        before = F.substring(body, done["at"] + 1, F.greatest(F.lit(0), x["start"] - done["at"]))
        fresh = x["start"] >= done["at"]
        return F.struct(F.concat(done["out"], F.when(fresh, F.concat(before, F.lit(mask))).otherwise(F.lit(""))).alias("out"),
                        F.greatest(done["at"], x["end"]).alias("at"))

    masked = F.aggregate(found, start, step, lambda done: F.concat(done["out"], F.substring(body, done["at"] + 1, F.char_length(body))))
    return docs.withColumn(text, F.when(F.size(found) > 0, masked).otherwise(body)).drop(found)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's credentials: numbers of the common kinds, and all spans as text."""
    docs = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    common = ("assign", "access", "hex")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda x: x["kind"].isin(*common))
    return docs.select("doc_id", *map(of_kind, common), F.sha2(listed(base), 256).alias("base_sha256"),
                       listed(F.col("secrets")).alias("spans"))
