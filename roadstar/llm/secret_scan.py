"""Secret scans with a ledger of what has been scanned.

Every version of a text is addressed by the hash of its content. The ledger
holds one row for each content and rule set that was scanned, with the spans
found. A scan reads only contents that the ledger lacks under the present
rules, however many paths and versions share them, appends what it found, and
joins the findings back to every row that has the content. All of it is built
from Spark's own functions.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.inputs import read_table
from roadstar.session import durable_dir


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern` (leftmost, not overlapping) whose `group` has at least `min_chars` characters."""
    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    # A run too short to count can hold no longer one, so the length can stand in the pattern.
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

#: A private key: from a begin mark to the next mark, if that is an end mark; else as far as the lines of the key go.
#: Every repetition is possessive, so a key may have any length and a text is read once however many marks it holds.
_BREAK = r"(?:\s|\\[nr]){1,4}"
PRIVATE_KEY = (r"-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
               r"(?:[^-]*+(?:-(?!----(?:BEGIN|END) [A-Z0-9 ]{0,40}PRIVATE KEY)[^-]*+)*+"
               r"-----END [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
               rf"|(?:{_BREAK}[A-Za-z-]{{1,30}}: [^\n\\]*+)*+(?:{_BREAK}[A-Za-z0-9+/=]{{16,}})++(?:{_BREAK}[A-Za-z0-9+/]*=)?|)")

#: The base rules come first, so a span's rule number tells whether it is one of theirs.
RULES = BASE_RULES + (
    Rule("private_key", PRIVATE_KEY),
    # GitHub, GitLab, Slack, Stripe, Google, npm, PyPI, Hugging Face, SendGrid, model providers, temporary AWS keys.
    Rule("provider_token", r"(?<![A-Za-z0-9_])(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}|glpat-[A-Za-z0-9_-]{20,}"
                           r"|xox[abeoprs]-[A-Za-z0-9-]{10,}|[rs]k_(?:live|test)_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35}"
                           r"|npm_[A-Za-z0-9]{36}|pypi-[A-Za-z0-9_-]{50,}|hf_[A-Za-z0-9]{30,}"
                           r"|SG\.[A-Za-z0-9_-]{16,}\.[A-Za-z0-9_-]{16,}|sk-[A-Za-z0-9_-]{32,}|ASIA[A-Z0-9]{16})"),
    Rule("url_password", r"""[A-Za-z][A-Za-z0-9+.-]{0,30}://[^\s/?#:@"'<>]*:[^\s/?#"'<>]+@"""),
)

SPANS = "array<struct<start: int, rule: int, kind: string, end: int>>"
LEDGER = f"blob string, rules string, spans {SPANS}"

#: Over how many tasks the rows of one content are dealt when findings are joined back.
DEALS = 32


def rules_version(rules: tuple[Rule, ...]) -> str:
    """A name for a rule set that changes whenever any of its rules does."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def _rule_spans(text: Column, number: int, rule: Rule) -> Column:
    """Spans of one rule: a match starts after all the text between and inside the matches before it."""
    pattern = F.lit(rule.pattern)
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("secret"))
    def step(done: Column, at: Column) -> Column:
        start = done["at"] + F.length(at["gap"])
        end = start + F.coalesce(F.length(at["match"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), F.lit(number).alias("rule"), F.lit(rule.kind).alias("kind"),
                                 end.alias("end")))
        counts = F.length(at["secret"]) >= rule.min_chars
        return F.struct(end.alias("at"),
                        F.when(counts, F.concat(done["spans"], found)).otherwise(done["spans"]).alias("spans"))

    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(steps, start, step)["spans"]).otherwise(none)


def find_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All spans in a text, by start and then by rule; offsets count code points and ends are exclusive."""
    return F.array_sort(F.concat(*[_rule_spans(text, number, rule) for number, rule in enumerate(rules)]))


def content_address(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def read_ledger(spark: SparkSession, ledger_dir: str, rules: tuple[Rule, ...]) -> DataFrame:
    """Scanned contents and their spans under the given rules; empty if there is no ledger yet."""
    try:
        rows = spark.read.schema(LEDGER).parquet(ledger_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], LEDGER)
    # Two scans at the same time may both have added a content.
    return rows.where(F.col("rules") == rules_version(rules)).dropDuplicates(["blob"]).select("blob", "spans")


def scan_new_versions(docs: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the contents that the ledger lacks, add them to it, and return the ledger for these rules.

    A scan that stops adds nothing, and its rerun starts over; one that ended
    leaves nothing to scan.
    """
    spark = docs.sparkSession
    contents = docs.select(content_address(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    unseen = contents.dropDuplicates(["blob"]).join(read_ledger(spark, ledger_dir, rules).select("blob"), "blob", "left_anti")
    (unseen.select("blob", F.lit(rules_version(rules)).alias("rules"), find_spans(F.col("text"), rules).alias("spans"))
     .write.mode("append").parquet(ledger_dir))
    return read_ledger(spark, ledger_dir, rules)


def _join_findings(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """All `rows`, which have a `blob` and a `deal`, with the spans of their content as `secret_spans`, null where there are none.

    A content with findings stands in the join once for every deal, so the
    rows that share it meet it in many tasks.
    """
    found = ledger.where(F.size("spans") > 0).select(
        F.col("blob").alias("secret_blob"), F.col("spans").alias("secret_spans"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(DEALS - 1).cast("long"))).alias("secret_deal"))
    return rows.join(found, (F.col("blob") == F.col("secret_blob")) & (F.col("deal") == F.col("secret_deal")), "left")


def _addressed(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """`columns` of all documents, with the address of their text and the deal that they fall to."""
    return docs.select(*columns, content_address(F.col("text")).alias("blob"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(DEALS).cast("long")).alias("deal"))


def scan_secrets(docs: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, spans) for every row of `docs`, scanning only what the ledger in `ledger_dir` lacks.

    A null text counts as empty and has no spans. Only doc_id and text are
    read, so other columns may have any name; repeated rows stay repeated.
    """
    found = _join_findings(_addressed(docs, "doc_id"), scan_new_versions(docs, ledger_dir, rules))
    return found.select("doc_id", F.coalesce("secret_spans", F.array().cast(SPANS)).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by `mark`; spans that overlap become one."""
    def step(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        before = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(done["out"], before, F.lit(mark))).otherwise(done["out"]).alias("out"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, step,
                       lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def redact_documents(docs: DataFrame, ledger_dir: str) -> DataFrame:
    """All documents with their columns, secrets in the text replaced; texts without any stay as they are."""
    # Whole rows travel as one column, so theirs may have any name.
    found = _join_findings(_addressed(docs, F.struct("*").alias("row")), scan_new_versions(docs, ledger_dir))
    text = F.when(F.col("secret_spans").isNull(), F.col("row.text")).otherwise(redact(F.col("row.text"), F.col("secret_spans")))
    return found.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def new_ledger_dir(spark: SparkSession) -> str:
    """A folder for a ledger of one run, on the storage that all machines share."""
    return durable_dir(spark, f"secret-ledger-{uuid.uuid4().hex}")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the base rules' spans, and the spans of all rules."""
    found = scan_secrets(read_table(spark, source_dir, "documents"), new_ledger_dir(spark))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(rule.kind) for rule in BASE_RULES]
    base = F.filter("spans", lambda s: s["rule"] < len(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
