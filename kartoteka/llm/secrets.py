"""Find credentials in texts with all rules compiled into one automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kartoteka.llm.automaton import Automaton, compile_patterns
from kartoteka.llm.tables import map_batches
from kartoteka.llm.textscan import grouped_texts


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``pattern``, of whose ``measured`` group a secret has at least ``least`` bytes.

    ``long_pattern`` matches wherever a long enough secret stands; the automaton looks for it.
    """

    kind: str
    pattern: str
    long_pattern: str
    measured: int = 0
    least: int = 1


ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

BASE_RULES = (
    Rule("assign", ASSIGN, ASSIGN.replace("]+)", "]{6,})"), 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]+", r"[0-9a-f]{24,}", 0, 24),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 15),
)
RULES = BASE_RULES + MORE_RULES

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def secret_spans(segment: bytes, rules: tuple[Rule, ...]) -> Iterator[tuple[int, int, int]]:
    """Rule number, start and end of the secrets in a segment: per rule leftmost matches that don't overlap, less short ones."""
    for k, rule in enumerate(rules):
        for m in re.finditer(rule.pattern.encode(), segment):
            if len(m[rule.measured]) >= rule.least:
                yield k, m.start(), m.end()


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets``: kind, start and end of each secret, in characters, by start and then order of rules.

    Whole texts are read in one pass of the automaton. It names the segments that hold a secret; only there the rules'
    own expressions give the exact borders. NULL counts as an empty text and has no secrets. Repeated rows get one
    result each.
    """
    automaton: Automaton = compile_patterns(rule.long_pattern for rule in rules)
    schema = T.StructType([docs.schema["doc_id"], T.StructField("secrets", SPANS)])

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found: list[list[dict]] = [[] for _ in range(len(batch))]
        for texts in grouped_texts(batch["text"], 8 << 20):
            starts, ends = automaton.segments_with_match(texts.data, texts.offsets)
            rows = texts.offsets.searchsorted(starts, "right") - 1
            leads = texts.data & 0xC0 != 0x80
            seen = counted = 0
            for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist(), strict=True):
                if seen <= (first := int(texts.offsets[row])):
                    seen, counted = first, 0
                counted += int(np.count_nonzero(leads[seen:start]))
                seen = start
                places = np.cumsum(leads[start:end], dtype=np.int32)
                for k, a, b in secret_spans(texts.data[start:end].tobytes(), rules):
                    at = counted + int(places[a]) - 1
                    found[texts.first + row].append({"kind": k, "start": at, "end": at + b - a})
        for spans in found:
            spans.sort(key=lambda s: (s["start"], s["kind"]))
            for s in spans:
                s["kind"] = rules[s["kind"]].kind
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))], names=schema.names)

    return map_batches(docs.select("doc_id", "text"), scan, schema)


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Count and locate the secrets in every document; a digest of the basic kinds makes results comparable between runs."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
    kinds = [rule.kind for rule in BASE_RULES]
    counts = [F.size(of_kinds(F.col("secrets"), [kind])).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(listed(of_kinds(F.col("secrets"), kinds)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
