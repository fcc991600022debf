"""Find secrets in texts, scanning each distinct text once per rule version.

Texts are addressed by their content (SHA-256).  A ledger records, per text and
rule version, the spans found; a run scans only the pairs the ledger lacks, and
every document with that text, in this run or a later one, shares the result.
Changing one rule's version rescans with that rule alone.

Everything is DataFrame expressions.  Copies of a text collapse before the
shuffle, so a text that a third of the documents share costs one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotline.llm.tables import stored
from ballotline.sinks.tables import commit_batch, next_batch_id, read_committed


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has ``at_least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    at_least: int = 0

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", 1, r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
         group=2, at_least=8),
    # A run that is too short can't hold a longer one, so the length is part of these two patterns.
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private-key", 1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("signed-token", 1, r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("code-host", 1, r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat-bot", 1, r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES

_SPANS = "array<struct<start:bigint,rank:int,kind:string,end:bigint,rule:string>>"
REPLACEMENT = "[secret]"


def blob_id(text: Column) -> Column:
    """The text's content address; NULL counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of one rule, in code points, end exclusive.

    Splitting at the matches gives the stretches between them; adding up the
    lengths of both gives every match's place.
    """
    between = F.split(text, rule.pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    steps = F.zip_with(F.slice(between, 1, F.size(matches)), F.arrays_zip(matches.alias("m"), values.alias("v")),
                       lambda gap, match: F.struct(F.length(gap).cast("long").alias("gap"),
                                                   F.length(match["m"]).cast("long").alias("length"),
                                                   (F.length(match["v"]) >= rule.at_least).alias("passes")))

    def place(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + step["length"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
                        end.alias("end"), F.lit(rule.key).alias("rule"))
        return F.struct(end.alias("at"), F.when(step["passes"], F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).cast(_SPANS).alias("spans"))

    none = F.array().cast(_SPANS)
    placed = F.aggregate(steps, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), place)
    return F.when(text.rlike(rule.pattern), placed["spans"]).otherwise(none)


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan the texts of ``docs`` for the rule versions the ledger lacks; return the new ledger rows.

    A row has the ``blob_id``, the ``rules`` scanned now and the ``spans`` found;
    append the rows to the ledger.  Texts without a finding get a row too, so
    they aren't scanned again.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    blobs = docs.select(text.alias("text")).groupBy(blob_id(F.col("text")).alias("blob_id")).agg(
        F.first("text").alias("text"))
    keys = F.array(*[F.lit(rule.key) for rule in rules])
    if ledger is None:
        todo = blobs.withColumn("rules", keys)
    else:
        seen = ledger.select("blob_id", F.explode("rules").alias("rule")).groupBy("blob_id").agg(
            F.collect_set("rule").alias("seen"))
        todo = (blobs.join(seen, "blob_id", "left")
                .withColumn("rules", F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>"))))
                .filter(F.size("rules") > 0))
    found = [_spans(F.col("text"), rule, rank) if ledger is None else
             F.when(F.array_contains("rules", rule.key), _spans(F.col("text"), rule, rank))
             .otherwise(F.array().cast(_SPANS)) for rank, rule in enumerate(rules)]
    return todo.select("blob_id", "rules", F.concat(*found).alias("spans"))


def updated_ledger(docs: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The ledger with every text of ``docs`` scanned; new rows are written to the work folder first."""
    new = stored(scan_unseen(docs, ledger, rules), "secret-ledger")
    return new if ledger is None else ledger.unionByName(new)


def kept_ledger(docs: DataFrame, folder: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``updated_ledger`` for a ledger that is kept in ``folder`` between runs, or started there.

    Texts and rule versions that earlier runs have scanned aren't scanned again.
    Each run adds one committed batch, so a run that fails half-way adds nothing.
    """
    spark = docs.sparkSession
    schema = T.StructType.fromDDL(f"blob_id string, rules array<string>, spans {_SPANS}")
    batch_id = next_batch_id(spark, folder)  # first, as it completes the batch of a run that was stopped
    known = read_committed(spark, folder, schema).drop("batch_id")
    commit_batch(scan_unseen(docs, known, rules), folder, batch_id)
    return read_committed(spark, folder, schema).drop("batch_id")


def findings(docs: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id, spans`` for every document: what the ledger has for its text under these rules.

    Spans are ordered by start, then by the rules' order.  A NULL or empty text has none.
    """
    current = [rule.key for rule in rules]
    with_spans = ledger.filter(F.size("spans") > 0).select(
        "blob_id", F.filter("spans", lambda span: span["rule"].isin(current)).alias("spans"))
    by_blob = with_spans.groupBy("blob_id").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    return (docs.select("doc_id", blob_id(F.col("text")).alias("blob_id")).join(by_blob, "blob_id", "left")
            .select("doc_id", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans")))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def _count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")


def finding_digest(found: DataFrame, base: Sequence[Rule] = BASE_RULES) -> DataFrame:
    """Per document of ``findings``: spans per base kind, a hash of all base spans, and all spans as text."""
    kinds = [rule.kind for rule in base]
    of_base = F.filter("spans", lambda span: span["kind"].isin(kinds))
    counts = [_count_of(kind).alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(span_list(of_base), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))


def redacted(docs: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``; other columns and documents stay.

    ``n_chars``, if there, is counted anew where a text changed.
    """
    current = [rule.key for rule in rules]
    spans = (ledger.filter(F.size("spans") > 0)
             .select(F.col("blob_id").alias("found_blob"),
                     F.filter("spans", lambda span: span["rule"].isin(current)).alias("found"))
             .groupBy("found_blob").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found")))
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    text = F.col("doc.text")

    def cut(done: Column, span: Column) -> Column:
        at, start = done["at"], span["start"]
        kept = F.when(start >= at, F.concat(text.substr((at + 1).cast("int"), (start - at).cast("int")),
                                            F.lit(REPLACEMENT))).otherwise(F.lit(""))
        return F.struct(F.greatest(at, span["end"]).alias("at"), F.concat(done["out"], kept).alias("out"))

    done = F.aggregate("found", F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")), cut)
    clean = F.concat(done["out"], text.substr((done["at"] + 1).cast("int"), F.length(text)))
    joined = packed.join(spans, blob_id(text) == F.col("found_blob"), "left")
    new_text = F.when(F.size(F.coalesce("found", F.array().cast(_SPANS))) > 0, clean).otherwise(text)
    joined = joined.withColumn("new_text", new_text)
    changed = {"text": F.col("new_text"),
               "n_chars": F.when(F.col("found_blob").isNull(), F.col("doc.n_chars")).otherwise(
                   F.length("new_text").cast("long")) if "n_chars" in docs.columns else None}
    return joined.select(*[changed[c].alias(c) if c in changed else F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
