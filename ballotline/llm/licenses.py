"""Find licence and rights notices with ordered signature rules.

A text is reduced to lower-case words.  Only rules whose keyword is among them
are tried, so most texts cost one set lookup per word.  Detections that lie
within one of an earlier rule are dropped.  Texts are scanned where they are
read; nothing is shuffled.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotline.llm.license_rules import identifier_labels, signatures
from ballotline.llm.tables import small_batches

# Phrases reported at every place, whatever the rules make of it, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
BASE_CONFIDENCE = 0.5
# ASCII letters become lower case, digits stay, other ASCII separates words; further characters belong to words.
WORD_BYTES = bytes(byte + 32 if 65 <= byte <= 90 else byte if byte > 127 or chr(byte).isalnum() else 32
                   for byte in range(256))
# What stands before a licence expression and between its identifiers, and identifiers that a project made up itself.
PREFIX = re.compile(r"(?<= )spdx licen[cs]e identifier ")
OPERATOR = re.compile(r" (?:or|and|with) ")
CUSTOM = re.compile(r"licenseref(?: \w+){1,8}?(?= (?:or|and|with) )|licenseref \w+")
_SPAN = "array<struct<label:string,start:bigint,end:bigint,confidence:double>>"


class Scanner:
    """The compiled rules; spans are in words, end exclusive."""

    def __init__(self, base: Mapping[str, str] = BASE_PHRASES):
        def compiled(pattern: str) -> re.Pattern:
            return re.compile(rf"(?<= )(?:{pattern})(?= )")

        self.rules = [(rule, compiled(rule.pattern)) for rule in signatures()]
        self.base = [(phrase.split()[0].encode(), compiled(phrase), label) for phrase, label in base.items()]
        self.keywords = {rule.keyword.encode() for rule, _ in self.rules} | {word for word, _, _ in self.base} | {b"spdx"}
        self.labels = identifier_labels()
        self.identifier = re.compile(rf"(?:{'|'.join(sorted(self.labels, key=len, reverse=True))})(?= )")

    def _identifiers(self, line: str) -> Iterator[tuple[int, int, str]]:
        """Start, end and label of every identifier in expressions such as "MIT OR (Apache-2.0 AND ISC)"."""
        for prefix in PREFIX.finditer(line):
            start, at = prefix.span()
            while name := self.identifier.match(line, at) or CUSTOM.match(line, at):
                yield start, name.end(), self.labels.get(name[0], "licenseref")
                operator = OPERATOR.match(line, name.end())
                if not operator:
                    break
                start = at = operator.end()

    def __call__(self, text: str | None) -> tuple[int, list[dict], list[dict]]:
        """Number of words, places of the base phrases, and surviving detections."""
        words = (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()
        present = self.keywords.intersection(words)
        if not present:
            return len(words), [], []
        line = f" {b' '.join(words).decode('utf-8', 'replace')} "

        def placed(found: Iterable[tuple[int, int, str]], confidence: float) -> Iterator[dict]:
            at, word = 0, -1
            for start, end, label in found:
                word += line.count(" ", at, start)
                at = start
                yield {"label": label, "start": word, "end": word + line[start:end].strip().count(" ") + 1,
                       "confidence": confidence}

        def spans(pattern: re.Pattern, label: str, confidence: float) -> Iterator[dict]:
            return placed(((*match.span(), label) for match in pattern.finditer(line)), confidence)

        places = [span for word, pattern, label in self.base if word in present
                  for span in spans(pattern, label, BASE_CONFIDENCE)]
        found = list(placed(self._identifiers(line), 1.0)) if b"spdx" in present else []
        found += [span for rule, pattern in self.rules if rule.keyword.encode() in present
                 for span in spans(pattern, rule.label, rule.confidence)]
        return len(words), places, _uncontained(found)


# No signature matches more words than this.
LONGEST = 64


def _uncontained(found: list[dict]) -> list[dict]:
    """Detections, in order of priority, without those inside one of higher priority; sorted by place."""
    starts: list[int] = []
    kept: list[dict] = []
    for span in found:
        at = bisect.bisect_right(starts, span["start"])
        near = bisect.bisect_left(starts, span["start"] - LONGEST)
        if not any(other["end"] >= span["end"] for other in kept[near:at]):
            starts.insert(at, span["start"])
            kept.insert(at, span)
    return kept


def license_marks(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, base, detections`` for every document.

    Both arrays hold (label, start, end, confidence), in words from 0.  A NULL
    text counts as empty: no words and no marks.
    """
    small_batches(docs.sparkSession)
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    span = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("confidence", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        for batch in batches:
            rows = [scanner(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([row[0] for row in rows], pa.int64()),
                 pa.array([row[1] for row in rows], span), pa.array([row[2] for row in rows], span)],
                names=["doc_id", "n_words", "base", "detections"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {doc_type}, n_words bigint, base {_SPAN}, detections {_SPAN}")


def _labels(*spans: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.transform(s, lambda x: x["label"]) for s in spans]))),
                        ",")


def mark_digest(marks: DataFrame) -> DataFrame:
    """Counts, first and last base place, labels and the strongest confidence (0 without marks) per document."""
    starts = F.transform("base", lambda span: span["start"])
    strongest = F.array_max(F.transform(F.concat("base", "detections"), lambda span: span["confidence"]))
    return marks.select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        _labels(F.col("base")).alias("base_labels"),
                        _labels(F.col("base"), F.col("detections")).alias("labels"),
                        F.coalesce(strongest, F.lit(0.0)).alias("score"))
